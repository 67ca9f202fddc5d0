"""Attribute each swap's fee to the liquidity positions that were in range at the time of the swap.

Joining swaps to positions would be quadratic in a high-volume pool, so both are bucketed into tick
cells instead. A running sum over time gives the in-range liquidity for each swap, and hence its fee
per unit of liquidity. A reverse running sum of those values gives the fees accrued per unit after
each liquidity change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.operators.ordered import Ordering
from swapmill.operators.ranges import explode_ranges_to_cells, explode_points_to_cells
from swapmill.operators.swaps import SWAP_ORDER
from swapmill.scratch import checkpoint, prepare_lookup_table
from swapmill.sources.feed import POSITION_KEY

IS_CHANGE = "delta IS NOT NULL"

# Common tick spacings. A position's bounds must be multiples of its pool's spacing.
_TICK_SPACINGS = (10, 60, 200)

_CELL_KEYS = ["pool_address", "level", "cell"]


def build_pool_history(changes: DataFrame, swaps: DataFrame) -> DataFrame:
    """Union liquidity changes (with a ``delta``) and swaps (with a ``tick`` and fees) into one table.

    Forward-fills ``pool_tick`` from the latest swap and ``last_change`` from the latest change. Pools
    without changes are excluded.
    """
    pools_with_changes = prepare_lookup_table(changes.select("pool_address").distinct())
    swaps = swaps.join(pools_with_changes, "pool_address", "left_semi")
    events = changes.unionByName(swaps, allowMissingColumns=True)
    last_change_sql = f"IF({IS_CHANGE}, struct({', '.join(SWAP_ORDER)}), NULL)"
    events, pool_ordering = Ordering.by_range(events, ["pool_address"], SWAP_ORDER)
    return checkpoint(
        pool_ordering.last_seen(events, pool_tick="tick", last_change=last_change_sql)
    )


def compute_earned_fees(history: DataFrame) -> DataFrame:
    """Compute each position's share of the swaps' ``fee0`` and ``fee1`` as ``fees0`` and ``fees1``."""
    with_spacing = history.join(
        prepare_lookup_table(infer_tick_spacings(history.where(IS_CHANGE))),
        "pool_address",
    )
    changes = with_spacing.where(IS_CHANGE).selectExpr(
        *POSITION_KEY,
        *SWAP_ORDER,
        "delta",
        "tick_lower DIV spacing AS first_step",
        "tick_upper DIV spacing AS end_step",
    )
    range_cells = checkpoint(explode_ranges_to_cells(changes, "first_step", "end_step"))
    active_cells = prepare_lookup_table(range_cells.select(_CELL_KEYS).distinct())

    def interleave_with_changes(swap_groups: DataFrame) -> tuple[DataFrame, Ordering]:
        point_cells = explode_points_to_cells(swap_groups, "step").join(
            active_cells, _CELL_KEYS, "left_semi"
        )
        events = point_cells.unionByName(range_cells, allowMissingColumns=True)
        events = events.withColumn("is_run", F.expr(f"NOT {IS_CHANGE}"))
        return Ordering.by_range(events, _CELL_KEYS, [*SWAP_ORDER, "is_run"])

    with_fees, cell_ordering = interleave_with_changes(
        _aggregate_swap_fees(with_spacing)
    )
    fees_per_liquidity = checkpoint(
        cell_ordering.running_sum(with_fees, in_cell="coalesce(delta, 0)")
        .where("is_run AND in_cell > 0")
        .groupBy("pool_address", *SWAP_ORDER, "step")
        .agg(
            *[
                F.expr(f"max(fee{side}) / sum(double(in_cell)) AS yield{side}")
                for side in (0, 1)
            ]
        )
    )
    with_yields, cell_ordering = interleave_with_changes(fees_per_liquidity)
    accrued = cell_ordering.reversed().running_sum(
        with_yields, later0="coalesce(yield0, 0)", later1="coalesce(yield1, 0)"
    )
    fee_aggs = [
        F.expr(f"greatest(sum(delta * later{side}), 0) AS fees{side}")
        for side in (0, 1)
    ]
    return accrued.where(IS_CHANGE).groupBy(*POSITION_KEY).agg(*fee_aggs)


def infer_tick_spacings(changes: DataFrame) -> DataFrame:
    """Infer each pool's ``spacing``: the largest common tick spacing that divides all position bounds, else 1."""
    candidates = [
        f"min(IF(tick_lower % {n} = 0 AND tick_upper % {n} = 0, {n}, 1))"
        for n in _TICK_SPACINGS
    ]
    return changes.groupBy("pool_address").agg(
        F.expr(f"greatest({', '.join(candidates)}) AS spacing")
    )


def _aggregate_swap_fees(history: DataFrame) -> DataFrame:
    """Sum swap fees by pool, preceding change and tick step. Swaps in a group share the same liquidity."""
    return (
        history.where(f"NOT {IS_CHANGE} AND last_change IS NOT NULL")
        .selectExpr(
            "pool_address",
            "last_change.*",
            "floor(tick / spacing) AS step",
            "fee0",
            "fee1",
        )
        .groupBy("pool_address", *SWAP_ORDER, "step")
        .agg(F.expr("sum(fee0) AS fee0"), F.expr("sum(fee1) AS fee1"))
    )
