"""Streaming jobs for the chain feed. All of them deduplicate replayed logs, however late they arrive."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.operators.swaps import filter_target_pools
from swapmill.plans.intake import load_swap_events
from swapmill.schemas import AMOUNT_TYPE, LOG_KEY, POOL_EVENTS, Field, TableSpec
from swapmill.scratch import checkpoint
from swapmill.session import run_in_parallel
from swapmill.sources import feed
from swapmill.sources.feed import CHAIN_ORDER, POSITION_KEY, FeedScope
from swapmill.store import BatchId, Store, Table
from swapmill.streaming.runner import (
    LookupSource,
    TriggerConfig,
    Transform,
    resolve_lookup,
    read_stream,
    run_stream,
)


def _log_table_spec(name: str, *columns: str) -> TableSpec:
    """Build a table spec with one row per log. Duplicates share a day, so only that partition is scanned."""
    selected_cols = ("block_time", *LOG_KEY, *columns)
    fields = tuple(field for field in POOL_EVENTS.fields if field.name in selected_cols)
    return TableSpec(name, fields, key=LOG_KEY, day_of="block_time")


_EVENT_COLUMNS = ("event_name", "block_number", "pool_address", "origin", "params")

EVENT_TABLES = {
    feed.SWAP: _log_table_spec("swap_events", *_EVENT_COLUMNS),
    feed.INITIALIZE: _log_table_spec("initialize_events", *_EVENT_COLUMNS),
    feed.MODIFY_LIQUIDITY: _log_table_spec("liquidity_events", *_EVENT_COLUMNS),
}

_LATEST_SWAP_SCHEMA = (
    "block_number bigint, log_index int, tx_hash binary, block_time timestamp, tick int"
)

POOL_STATE = TableSpec(
    "pool_state",
    (
        Field("pool_address", "binary", required=True),
        Field("swaps", "bigint", required=True),
        Field("net_amount0", AMOUNT_TYPE, required=True),
        Field("net_amount1", AMOUNT_TYPE, required=True),
        Field("latest", f"struct<{_LATEST_SWAP_SCHEMA}>", required=True),
    ),
    key=("pool_address",),
)

LIQUIDITY_POSITIONS = TableSpec(
    "liquidity_positions",
    (
        Field("pool_address", "binary", required=True),
        Field("provider", "binary", required=True),
        Field("tick_lower", "int", required=True),
        Field("tick_upper", "int", required=True),
        Field("liquidity", AMOUNT_TYPE, required=True),
        Field("changes", "bigint", required=True),
        Field("last_change", "timestamp", required=True),
    ),
    key=POSITION_KEY,
    bucket_by=POSITION_KEY,
    scattered_updates=True,
)


def _events(
    store: Store, path: str, scope: FeedScope, trigger: TriggerConfig
) -> DataFrame:
    return scope.select(read_stream(store.spark, path, POOL_EVENTS, trigger))


def index_swaps(
    store: Store,
    path: str,
    scope: FeedScope,
    pools: LookupSource,
    run_time: datetime | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> Table:
    """Load valid swaps from the target pools into the raw swap table.

    Invalid swaps are quarantined if they belong to a target pool or have a null pool address.
    """
    swaps_df = _events(store, path, scope, trigger).where(f"event_name = '{feed.SWAP}'")

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        pools_df = resolve_lookup(pools)
        flagged_df = batch_df.join(
            pools_df.select("pool_address", "is_target"), "pool_address", "left"
        )
        load_swap_events(
            store,
            flagged_df.where("is_target OR pool_address IS NULL"),
            pools_df,
            run_time,
        )

    run_stream(store, "index_swaps", swaps_df, process_batch, trigger)
    return store.raw_swaps


def route_events(
    store: Store,
    path: str,
    scope: FeedScope,
    pools: LookupSource,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write the target pools' unparsed events to one table per event type and return their union."""
    events_df = _events(store, path, scope, trigger)
    tables = {
        event_name: store.table(spec) for event_name, spec in EVENT_TABLES.items()
    }

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        def insert_events(event_name: str) -> None:
            tables[event_name].insert_new(
                deduped_df.where(f"event_name = '{event_name}'")
            )

        deduped_df = checkpoint(
            filter_target_pools(batch_df, resolve_lookup(pools)).distinct()
        )
        run_in_parallel(
            store.spark, *[partial(insert_events, event_name) for event_name in tables]
        )

    run_stream(
        store,
        "route_events",
        events_df.where(F.col("event_name").isin(*tables)),
        process_batch,
        trigger,
    )
    return reduce(DataFrame.unionByName, [table.read() for table in tables.values()])


def track_pool_state(
    store: Store, path: str, scope: FeedScope, trigger: TriggerConfig = TriggerConfig()
) -> Table:
    """Maintain each pool's swap count, net token flows and latest swap."""

    def to_deltas(df: DataFrame) -> DataFrame:
        latest_expr = f"struct({', '.join(CHAIN_ORDER)}, block_time, tick) AS latest"
        return df.selectExpr(
            "pool_address",
            "1 AS swaps",
            "amount0 AS net_amount0",
            "amount1 AS net_amount1",
            latest_expr,
        )

    def aggregate(df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("swaps", "net_amount0", "net_amount1")
        ]
        return df.groupBy("pool_address").agg(
            *sum_exprs, F.max("latest").alias("latest")
        )

    swaps_df = _events(store, path, scope, trigger).where(f"event_name = '{feed.SWAP}'")
    return _aggregate_exactly_once(
        store, POOL_STATE, swaps_df, feed.valid_swaps, to_deltas, aggregate, trigger
    )


def track_liquidity(
    store: Store, path: str, scope: FeedScope, trigger: TriggerConfig = TriggerConfig()
) -> Table:
    """Maintain each position's liquidity, change count and last change time."""

    def to_deltas(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *POSITION_KEY,
            "delta AS liquidity",
            "1 AS changes",
            "block_time AS last_change",
        )

    def aggregate(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("liquidity", "changes")]
        return df.groupBy(*POSITION_KEY).agg(
            *sum_exprs, F.max("last_change").alias("last_change")
        )

    events_df = _events(store, path, scope, trigger).where(
        f"event_name = '{feed.MODIFY_LIQUIDITY}'"
    )
    return _aggregate_exactly_once(
        store,
        LIQUIDITY_POSITIONS,
        events_df,
        feed.liquidity_changes,
        to_deltas,
        aggregate,
        trigger,
    )


def _aggregate_exactly_once(
    store: Store,
    spec: TableSpec,
    events_df: DataFrame,
    parse_fn: Transform,
    delta_fn: Transform,
    agg_fn: Transform,
    trigger: TriggerConfig,
) -> Table:
    """Merge each log into an aggregate table exactly once, deduplicating against a ledger table.

    The aggregates are committed first, with their batch ID. If the job fails before the ledger is
    written, the replayed batch finds the same new logs, skips the merge and appends to the ledger.
    """
    table = store.table(spec)
    ledger = store.table(_log_table_spec(f"{spec.name}_ledger"))

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        new_logs_df = ledger.unseen(checkpoint(parse_fn(batch_df)))
        table.merge(agg_fn(delta_fn(new_logs_df)), agg_fn, batch_id)
        ledger.append(new_logs_df)

    run_stream(store, spec.name, events_df, process_batch, trigger)
    return table
