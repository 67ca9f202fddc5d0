"""Reconcile known positions against pool-reported liquidity and compute their daily value.

A position is *funded* if its running balance never goes negative. A negative balance indicates a
missing deposit. Only funded positions are included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapmill.analytics.fee_attribution import infer_tick_spacings
from swapmill.functions.amounts import negate
from swapmill.operators.ordered import Ordering
from swapmill.operators.ranges import (
    explode_ranges_to_cells,
    explode_points_to_cells,
    with_cell_bounds,
)
from swapmill.operators.ranking import sessionize_rows
from swapmill.operators.swaps import with_block_date, with_decimals
from swapmill.schemas import AMOUNT_TYPE, LOG_KEY
from swapmill.scratch import checkpoint, prepare_lookup_table
from swapmill.sources.feed import CHAIN_ORDER, POSITION_KEY

# Price ratio between consecutive ticks.
TICK_BASE = 1.0001

# Prices at ticks beyond +/-MAX_TICK do not occur on chain and would overflow a double.
MAX_TICK = 887_272

_CELL_KEYS = ["pool_address", "level", "cell"]
_TICK_EVENT_KEYS = ["pool_address", *CHAIN_ORDER, "tick"]
_POOL_DAY_KEYS = ["pool_address", "block_date"]
_SEGMENT_KEYS = ["stretch", "pool_address"]

# Break ties in chain order by sorting liquidity changes before swaps.
_EVENT_ORDER = [*CHAIN_ORDER, "is_swap"]


def sqrt_price_sql(tick: str) -> str:
    """Return SQL for the square root of the price at a tick."""
    return f"pow({TICK_BASE}D, least(greatest({tick}, {-MAX_TICK}), {MAX_TICK}) / 2)"


def clamped_sqrt_price_sql(tick: str) -> str:
    """Return ``sqrt_price_sql`` with the tick clamped to the position's tick range."""
    return sqrt_price_sql(f"least(greatest({tick}, tick_lower), tick_upper)")


def reconcile_liquidity(changes: DataFrame, swaps: DataFrame) -> DataFrame:
    """Compare each swap's reported ``active_liquidity`` with the computed ``seen_liquidity``.

    A ``verdict`` of 'short' indicates missing deposits, and 'excess' indicates missing withdrawals.
    """
    verdict_sql = """CASE
        WHEN active_liquidity IS NULL THEN 'unknown'
        WHEN seen_liquidity < active_liquidity THEN 'short'
        WHEN seen_liquidity = active_liquidity THEN 'equal'
        ELSE 'excess'
    END"""
    reported = swaps.select(*_TICK_EVENT_KEYS, "active_liquidity")
    return with_seen_liquidity(
        reported, filter_funded_changes(filter_valid_changes(changes))
    ).selectExpr(
        *LOG_KEY,
        "pool_address",
        "active_liquidity",
        "seen_liquidity",
        f"{verdict_sql} AS verdict",
    )


def compute_value_locked(
    changes: DataFrame,
    swaps: DataFrame,
    pools: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Compute daily total value locked (TVL) and fees for each listed pool, from its first event to its last.

    Tokens are valued at their latest positive price as of that day. Both USD columns are null if
    either token is missing a price or decimals.
    """
    changes, swaps = (
        df.join(pools, "pool_address", "left_semi") for df in (changes, swaps)
    )
    changes = filter_valid_changes(changes)
    funded_changes = checkpoint(filter_funded_changes(changes))
    closes = prepare_lookup_table(_compute_daily_closes(changes, swaps))
    pool_days = (
        closes.join(
            _compute_daily_holdings(funded_changes, closes), _POOL_DAY_KEYS, "left"
        )
        .join(_compute_daily_fees(swaps, funded_changes), _POOL_DAY_KEYS, "left")
        .fillna(0, ["positions", "locked0", "locked1", "fees0", "fees1"])
        .join(pools.select("pool_address", "token0", "token1"), "pool_address")
    )
    for side in (0, 1):
        pool_days = _with_latest_unit_price(
            pool_days, tokens, prices, f"token{side}", f"unit{side}"
        )
    return pool_days.selectExpr(
        *_POOL_DAY_KEYS,
        "close_tick",
        "positions",
        "locked0",
        "locked1",
        "locked0 * unit0 + locked1 * unit1 AS locked_usd",
        "fees0 * unit0 + fees1 * unit1 AS fees_usd",
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep changes with a valid tick range, then deduplicate and checkpoint them."""
    is_valid_range = f"{-MAX_TICK} <= tick_lower AND tick_lower < tick_upper AND tick_upper <= {MAX_TICK}"
    return checkpoint(changes.where(is_valid_range).distinct())


def filter_funded_changes(changes: DataFrame) -> DataFrame:
    """Keep the changes of positions whose running balance never goes negative."""
    partitioned, position_ordering = Ordering.by_range(
        changes, POSITION_KEY, CHAIN_ORDER
    )
    negative_balances = position_ordering.running_sum(
        partitioned, held="liquidity_delta"
    ).where("held < 0")
    unfunded_positions = prepare_lookup_table(
        negative_balances.select(*POSITION_KEY).distinct()
    )
    return changes.join(unfunded_positions, list(POSITION_KEY), "left_anti")


def with_seen_liquidity(swaps: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``seen_liquidity``: the sum of all earlier ``changes`` whose range contains the swap's tick.

    Avoids joining swaps to positions. Within a segment (``stretch``), which ends no later than the
    pool's next change, liquidity depends only on the tick. Per-tick deltas are computed once per
    segment, and each swap takes their running sum up to its own tick. All columns of ``swaps`` are
    shuffled, so prune unused ones first.
    """
    changes = changes.select(
        "pool_address", *CHAIN_ORDER, "tick_lower", "tick_upper", "liquidity_delta"
    )
    events = _union_events(changes.where("liquidity_delta <> 0"), swaps)
    changes, segmented_swaps = sessionize_rows(
        events, ["pool_address", *_EVENT_ORDER], starts="NOT is_swap"
    )
    tick_events = _union_events(
        _compute_liquidity_deltas(changes, segmented_swaps),
        segmented_swaps.select("stretch", *swaps.columns),
    )
    # Within a tick, sort negative deltas before positive ones so that intermediate sums do not overflow.
    tick_ordering = Ordering(_SEGMENT_KEYS, ["tick", "is_swap", "step"])
    with_liquidity = tick_ordering.running_sum(
        tick_events, seen_liquidity="coalesce(step, 0)"
    ).where("is_swap")
    if not _has_unique_log_keys(swaps):
        liquidity_by_key = with_liquidity.groupBy(*LOG_KEY).agg(
            F.expr("sum(seen_liquidity) AS seen_liquidity")
        )
        with_liquidity = swaps.join(liquidity_by_key, list(LOG_KEY), "left")
    return with_liquidity.selectExpr(
        *swaps.columns,
        f"CAST(coalesce(seen_liquidity, 0) AS {AMOUNT_TYPE}) AS seen_liquidity",
    )


def compute_accrued_fees(changes: DataFrame, swaps: DataFrame) -> DataFrame:
    """Compute each position's accrued ``fees0`` and ``fees1`` from swaps that have a ``seen_liquidity`` column.

    A reverse running sum over time gives the fees accrued per unit of liquidity after each change.
    """
    yield_exprs = [
        f"{_fee_per_liquidity_sql(_swap_fee_sql(side))} AS yield{side}"
        for side in (0, 1)
    ]
    swap_yields = checkpoint(
        swaps.where("seen_liquidity > 0").selectExpr(*_TICK_EVENT_KEYS, *yield_exprs)
    )
    range_cells = checkpoint(
        explode_ranges_to_cells(changes.drop("block_time"), "tick_lower", "tick_upper")
    )
    active_cells = prepare_lookup_table(range_cells.select(_CELL_KEYS).distinct())
    events, cell_ordering = _index_by_cell(
        range_cells,
        explode_points_to_cells(swap_yields, "tick"),
        active_cells,
        CHAIN_ORDER,
    )
    accrued = cell_ordering.reversed().running_sum(
        events, later0="coalesce(yield0, 0)", later1="coalesce(yield1, 0)"
    )
    fee_aggs = [
        F.expr(f"greatest(sum(liquidity_delta * later{side}), 0) AS fees{side}")
        for side in (0, 1)
    ]
    return accrued.where("NOT is_swap").groupBy(*POSITION_KEY).agg(*fee_aggs)


def get_latest_events(changes: DataFrame, swaps: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change or swap per ``keys`` (pool, or pool and day).

    The ``last`` struct contains the event's sort columns followed by its ``tick``.
    """
    events = changes.selectExpr(
        "block_time", *_TICK_EVENT_KEYS, "false AS is_swap"
    ).union(swaps.selectExpr("block_time", *_TICK_EVENT_KEYS, "true"))
    return (
        with_block_date(events)
        .groupBy(*keys)
        .agg(F.max(F.struct(*_EVENT_ORDER, "tick")).alias("last"))
    )


def _union_events(changes: DataFrame, swaps: DataFrame) -> DataFrame:
    """Union changes and swaps, adding an ``is_swap`` flag."""
    changes = changes.selectExpr("*", "false AS is_swap")
    swaps = swaps.selectExpr("*", "true AS is_swap")
    return changes.unionByName(swaps, allowMissingColumns=True)


def _has_unique_log_keys(swaps: DataFrame) -> bool:
    """Check that all log keys are non-null and unique, so the caller can skip an aggregation by key.

    Compares 64-bit hashes, so a collision can only cause a false negative.
    """
    key_hash_sql = (
        "IF(tx_hash IS NULL OR log_index IS NULL, NULL, xxhash64(tx_hash, log_index))"
    )
    return swaps.selectExpr(f"count(DISTINCT {key_hash_sql}) = count(*)").first()[0]


def _compute_liquidity_deltas(changes: DataFrame, swaps: DataFrame) -> DataFrame:
    """Compute each segment's liquidity delta (``step``) at each ``tick`` around its swaps.

    Every cell that contains a swap adds its running sum at its lower bound and subtracts it at its
    upper bound. Cells are measured in units of the pool's tick spacing to reduce the cells per range.
    """
    # Join spacings by segment to avoid skew: joining by pool would send a high-volume pool to one task.
    segments = (
        changes.select(_SEGMENT_KEYS).union(swaps.select(_SEGMENT_KEYS)).distinct()
    )
    spacings = checkpoint(
        segments.join(checkpoint(infer_tick_spacings(changes)), "pool_address")
    )
    bound_exprs = ["tick_lower DIV spacing AS low", "tick_upper DIV spacing AS high"]
    tick_ranges = changes.join(spacings, _SEGMENT_KEYS).selectExpr(
        *_SEGMENT_KEYS, *bound_exprs, "liquidity_delta"
    )
    ticks = swaps.join(spacings, _SEGMENT_KEYS).selectExpr(
        *_SEGMENT_KEYS, "spacing", "floor(tick / spacing) AS tick"
    )

    # Deduplicate to one row per segment and cell by keeping the segment's lowest tick in that cell.
    ticks = (
        Ordering(_SEGMENT_KEYS, ["tick"])
        .previous(ticks, below="tick")
        .where("tick IS DISTINCT FROM below")
    )
    tick_cells = with_cell_bounds(explode_points_to_cells(ticks, "tick"), "low", "high")
    point_cells = checkpoint(
        tick_cells.where("below IS NULL OR below < low").select(
            *_CELL_KEYS, "stretch", "spacing"
        )
    )
    range_cells = checkpoint(
        explode_ranges_to_cells(tick_ranges, "low", "high").drop("low", "high")
    )
    cell_flags = (
        _union_events(range_cells, point_cells)
        .groupBy(_CELL_KEYS)
        .agg(F.expr("min(is_swap) < max(is_swap) AS has_both"))
    )
    active_cells = prepare_lookup_table(cell_flags.where("has_both").select(_CELL_KEYS))

    events, cell_ordering = _index_by_cell(
        range_cells.join(active_cells, _CELL_KEYS, "left_semi"),
        point_cells,
        active_cells,
        ["stretch"],
    )
    cell_balances = cell_ordering.running_sum(
        events, held="coalesce(liquidity_delta, 0)"
    ).where("is_swap AND held <> 0")
    cells = with_cell_bounds(cell_balances, "low", "high").withColumn(
        "reversed", negate("held")
    )
    return cells.selectExpr(
        *_SEGMENT_KEYS,
        "stack(2, int(low * spacing), held, int(high * spacing), reversed) AS (tick, step)",
    )


def _index_by_cell(
    range_cells: DataFrame,
    point_cells: DataFrame,
    active_cells: DataFrame,
    order: Sequence[str],
) -> tuple[DataFrame, Ordering]:
    """Union the changes' range cells with the swaps' point cells in ``active_cells``, and order rows within each cell."""
    events = range_cells.unionByName(
        point_cells.join(active_cells, _CELL_KEYS, "left_semi"),
        allowMissingColumns=True,
    ).drop("tick")
    events = events.withColumn("is_swap", F.isnull("liquidity_delta"))
    return Ordering.by_range(events, _CELL_KEYS, [*order, "is_swap"])


def _swap_fee_sql(side: int) -> str:
    """Return SQL for a swap's fee in one token: ``fee_ppm`` of the input amount, or null if unknown."""
    return f"double(greatest(amount{side}, 0)) * fee_ppm / 1e6"


def _fee_per_liquidity_sql(fee_sql: str) -> str:
    """Return SQL for a swap's fee per unit of liquidity.

    Divides by the reported liquidity, or by ``seen_liquidity`` if the reported value is lower or null.
    """
    return f"{fee_sql} / double(greatest(seen_liquidity, active_liquidity))"


def _compute_daily_closes(changes: DataFrame, swaps: DataFrame) -> DataFrame:
    """Return the ``close_tick`` and the pool's ``last_day`` per pool and day, including days without events."""
    pool_window = Window.partitionBy("pool_address")
    date_window = pool_window.orderBy("block_date")
    closes = get_latest_events(changes, swaps, *_POOL_DAY_KEYS).select(
        *_POOL_DAY_KEYS,
        F.max("last").over(date_window)["tick"].alias("close_tick"),
        F.max("block_date").over(pool_window).alias("last_day"),
        F.lead("block_date").over(date_window).alias("next_day"),
    )
    return _forward_fill_days(closes)


def _forward_fill_days(df: DataFrame) -> DataFrame:
    """Repeat each row daily from ``block_date`` until ``next_day`` (exclusive), or through ``last_day`` if null."""
    exploded_dates = F.expr(
        "explode(sequence(block_date, coalesce(next_day - 1, last_day)))"
    )
    return df.withColumn("block_date", exploded_dates).drop("next_day")


def _compute_daily_holdings(funded_changes: DataFrame, closes: DataFrame) -> DataFrame:
    """Count open ``positions`` per pool and day, and sum their token holdings in base units at the close."""
    by_position_day = with_block_date(funded_changes).groupBy(
        *POSITION_KEY, "block_date"
    )
    date_window = Window.partitionBy(*POSITION_KEY).orderBy("block_date")
    balances = by_position_day.agg(
        F.expr("sum(liquidity_delta) AS change")
    ).withColumns(
        {
            "held": F.sum("change").over(date_window),
            "next_day": F.lead("block_date").over(date_window),
        }
    )
    open_positions = _forward_fill_days(
        balances.where("held > 0").join(closes.drop("close_tick"), _POOL_DAY_KEYS)
    )
    sqrt_lower = sqrt_price_sql("tick_lower")
    sqrt_close = clamped_sqrt_price_sql("close_tick")
    sqrt_upper = sqrt_price_sql("tick_upper")
    return (
        open_positions.join(closes.drop("last_day"), _POOL_DAY_KEYS)
        .groupBy(_POOL_DAY_KEYS)
        .agg(
            F.expr("count(*) AS positions"),
            F.expr(f"sum(held * (1 / {sqrt_close} - 1 / {sqrt_upper})) AS locked0"),
            F.expr(f"sum(held * ({sqrt_close} - {sqrt_lower})) AS locked1"),
        )
    )


def _compute_daily_fees(swaps: DataFrame, funded_changes: DataFrame) -> DataFrame:
    """Sum the swap fees paid to funded positions per pool and day, in base units.

    Swaps are projected to their keys, date and fee inputs (as doubles) first to reduce shuffle size.
    """
    swap_fees = with_block_date(swaps).selectExpr(
        *_TICK_EVENT_KEYS,
        "block_date",
        "double(active_liquidity) AS active_liquidity",
        *[f"{_swap_fee_sql(side)} AS fees{side}" for side in (0, 1)],
    )
    fee_aggs = [
        F.expr(
            f"sum(seen_liquidity * ({_fee_per_liquidity_sql(fee_col)})) AS {fee_col}"
        )
        for fee_col in ("fees0", "fees1")
    ]
    return (
        with_seen_liquidity(swap_fees, funded_changes)
        .where("seen_liquidity > 0")
        .groupBy(_POOL_DAY_KEYS)
        .agg(*fee_aggs)
    )


def _with_latest_unit_price(
    days: DataFrame, tokens: DataFrame, prices: DataFrame, token_col: str, name: str
) -> DataFrame:
    """As-of join the latest USD price per base unit of the token in ``token_col``, as column ``name``."""
    next_price_date = F.lead("price_date").over(
        Window.partitionBy("token_address").orderBy("price_date")
    )
    price_intervals = prices.where("price_usd > 0").withColumn("until", next_price_date)
    price_intervals = with_decimals(
        price_intervals, tokens, "token_address", "decimals"
    ).selectExpr(
        "token_address",
        "price_date",
        "until",
        f"try_divide(price_usd, pow(10, decimals)) AS {name}",
    )
    join_condition = f"{token_col} = token_address AND price_date <= block_date AND (block_date < until OR until IS NULL)"
    return days.join(price_intervals, F.expr(join_condition), "left").drop(
        "token_address", "price_date", "until"
    )
