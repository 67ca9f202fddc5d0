"""Swap counts and volume by day, pool, pool kind and flow source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapmill.functions.amounts import exact_abs
from swapmill.operators.enrich import with_labels
from swapmill.operators.swaps import (
    transaction_ordering,
    pool_kind,
    with_block_date,
    with_usd_volume,
)
from swapmill.schemas import AGGREGATOR
from swapmill.scratch import checkpoint

# Cube dimensions, keyed by their one-letter code in the ``grain`` column.
_DIMENSIONS = {"d": "block_date", "p": "pool_address", "f": "flow_source"}


def build_volume_aggregates() -> list[Column]:
    """Return aggregate expressions for the swap count and the exact volume of each token."""
    return [
        F.expr("count(*) AS swaps"),
        F.sum(exact_abs("amount0")).alias("volume0"),
        F.sum(exact_abs("amount1")).alias("volume1"),
    ]


def compute_daily_volume(
    facts: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute the swap count, token volume and USD volume per day and pool."""
    return (
        with_usd_volume(facts, tokens, prices)
        .groupBy("block_date", "pool_address")
        .agg(*build_volume_aggregates(), F.expr("sum(volume_usd) AS volume_usd"))
    )


def compare_hooked_vs_static(
    facts: DataFrame,
    pools: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Compare traders, volume and fees between hooked and static pools per day and token pair."""
    pool_attrs = pools.select("pool_address", "fee_bps", pool_kind())
    pair_day_key = ["block_date", "token0", "token1"]
    per_trader = (
        with_usd_volume(facts.join(pool_attrs, "pool_address"), tokens, prices)
        .groupBy(*pair_day_key, "pool_kind", "trader")
        .agg(
            F.expr("count(*) AS swaps"),
            F.expr("sum(volume_usd) AS volume_usd"),
            F.expr("sum(volume_usd * coalesce(fee_bps, 0) / 10000) AS fee_usd"),
        )
    )
    totals = (
        with_labels(per_trader, labels)
        .groupBy(*pair_day_key, "pool_kind")
        .agg(
            F.expr("sum(swaps) AS swaps"),
            F.expr("count(*) AS traders"),
            F.expr(
                f"sum(IF(flow_source = '{AGGREGATOR}', swaps, 0)) AS aggregator_swaps"
            ),
            F.expr("sum(volume_usd) AS volume_usd"),
            F.expr("sum(fee_usd) AS fee_usd"),
        )
    )
    pair_volume = F.sum("volume_usd").over(Window.partitionBy(pair_day_key))
    return totals.withColumn("volume_share", F.try_divide("volume_usd", pair_volume))


def compute_rolling_volume(
    swaps: DataFrame, tokens: DataFrame, prices: DataFrame, days: int = 7
) -> DataFrame:
    """Compute each pool's swap count, distinct senders and USD volume over the trailing ``days`` days.

    Each pool has one row per day from its first swap to the latest swap in any pool. A sender adds
    +1 on each active day and -1 after ``days`` days or on their next active day, whichever is first.
    The distinct count is the running sum of these deltas, which avoids duplicating each swap into
    every window that contains it.
    """
    sender_activity = (
        with_usd_volume(swaps, tokens, prices)
        .groupBy("pool_address", "sender", "block_date")
        .agg(F.expr("count(*) AS swaps"), F.expr("sum(volume_usd) AS volume"))
    )
    sender_window = Window.partitionBy("pool_address", "sender").orderBy("block_date")
    expiry_date = F.least(
        F.lead("block_date").over(sender_window), F.date_add("block_date", days)
    )
    deltas = sender_activity.withColumn("leaves", expiry_date).selectExpr(
        "pool_address",
        "stack(2, block_date, 1, swaps, volume, leaves, -1, 0L, 0D)"
        " AS (block_date, entered, swaps, volume)",
    )
    measures = ["entered", "swaps", "volume"]
    daily_totals = checkpoint(
        deltas.groupBy("pool_address", "block_date").agg(
            *[F.sum(m).alias(m) for m in measures]
        )
    )
    last_day = daily_totals.where("swaps > 0").agg(F.max("block_date")).scalar()
    date_spine = (
        daily_totals.groupBy("pool_address")
        .agg(F.min("block_date").alias("first_day"))
        .withColumn("last_day", last_day)
        .selectExpr(
            "pool_address", "explode(sequence(first_day, last_day)) AS block_date"
        )
    )
    cumulative_window = Window.partitionBy("pool_address").orderBy("block_date")
    trailing_window = cumulative_window.rowsBetween(1 - days, 0)
    return (
        date_spine.join(daily_totals, ["pool_address", "block_date"], "left")
        .fillna(0, measures)
        .select(
            "pool_address",
            "block_date",
            "swaps",
            F.sum("swaps").over(trailing_window).alias(f"swaps_{days}d"),
            F.sum("entered").over(cumulative_window).alias(f"traders_{days}d"),
            F.sum("volume").over(trailing_window).alias(f"volume_usd_{days}d"),
        )
    )


def build_volume_cube(
    facts: DataFrame, tokens: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute totals for every subset of day, pool and flow source. Rolled-up dimensions are 'all'.

    A single cube with two distinct counts would shuffle up to 24 copies of every fact row, so each
    measure is pre-aggregated as far as possible before it is cubed.
    """
    dims = list(_DIMENSIONS.values())
    facts = with_block_date(facts)
    sum_exprs = [F.expr("sum(swaps) AS swaps"), F.expr("sum(volume_usd) AS volume_usd")]
    priced_swaps = with_usd_volume(facts, tokens, prices).withColumn("swaps", F.lit(1))
    tx_counts = _count_distinct_per_cube_cell(
        transaction_ordering(facts).colocate(facts), "tx_hash", dims
    )
    trader_counts = _count_distinct_per_cube_cell(facts, "trader", dims)
    measures = ["swaps", "transactions", "traders", "volume_usd"]
    totals = (
        priced_swaps.groupBy(dims)
        .agg(*sum_exprs)
        .cube(dims)
        .agg(*sum_exprs)
        .unionByName(tx_counts.toDF(*dims, "transactions"), allowMissingColumns=True)
        .unionByName(trader_counts.toDF(*dims, "traders"), allowMissingColumns=True)
        .groupBy(dims)
        .agg(*[F.max(measure).alias(measure) for measure in measures])
    )
    grain_exprs = [
        f"IF({col_name} IS NULL, '-', '{code}')"
        for code, col_name in _DIMENSIONS.items()
    ]
    return totals.selectExpr(
        f"concat({', '.join(grain_exprs)}) AS grain",
        "coalesce(string(block_date), 'all') AS period",
        "coalesce(lower(hex(pool_address)), 'all') AS pool_address",
        "coalesce(flow_source, 'all') AS flow_source",
        *measures,
    )


def _count_distinct_per_cube_cell(
    facts: DataFrame, id_col: str, dims: list[str]
) -> DataFrame:
    """Count the distinct values of ``id_col`` for every subset of the columns in ``dims``.

    An ID that appears in only one finest-grain cell, as most transactions do, cannot be double
    counted. These IDs are pre-aggregated into additive counts; only the rest enter the cube individually.
    """
    id_cells = facts.select(id_col, *dims).distinct()
    multi_cell_id = F.when(
        F.count("*").over(Window.partitionBy(id_col)) > 1, F.col(id_col)
    )
    partial_counts = (
        id_cells.withColumn("id", multi_cell_id).groupBy(*dims, "id").count()
    )
    return partial_counts.cube(dims).agg(
        F.expr("count(DISTINCT id) + sum(IF(id IS NULL, count, 0))")
    )
