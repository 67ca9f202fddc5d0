"""Streaming jobs over raw swaps, which the indexer delivers exactly once but in any order.

Each job's ``source`` is either a landing path or the stored table. When swaps in the table are updated
or deleted, the job recomputes the affected transactions, days or signers.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapmill.analytics.volume import build_volume_aggregates
from swapmill.functions.times import (
    hours_between,
    period_index,
    seconds_between,
    utc_date,
    utc_hour,
)
from swapmill.operators.enrich import (
    enrich_swap_subset,
    select_fact_swaps,
    find_new_hops,
)
from swapmill.operators.swaps import with_block_date, with_usd_volume
from swapmill.plans.corrections import sync_facts
from swapmill.quality.checks import MAX_AGE_HOURS
from swapmill.schemas import AMOUNT_TYPE, LOG_KEY, RAW_SWAPS, Field, TableSpec
from swapmill.scratch import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    prepare_lookup_table,
)
from swapmill.store import BatchId, Changes, Store, Table
from swapmill.streaming.runner import (
    LookupSource,
    TriggerConfig,
    consume_changes,
    resolve_lookup,
)

# A signer's session ends after an inactivity gap longer than this.
SESSION_GAP_SECONDS = 1800

HOURLY_VOLUME = TableSpec(
    "hourly_volume",
    (
        Field("pool_address", "binary", required=True),
        Field("hour_start", "timestamp", required=True),
        Field("swaps", "bigint", required=True),
        Field("volume0", AMOUNT_TYPE, required=True),
        Field("volume1", AMOUNT_TYPE, required=True),
        Field("volume_usd", "double", required=True),
    ),
    key=("pool_address", "hour_start"),
    day_of="hour_start",
    sort_by=("pool_address", "hour_start"),
)

POOL_ACTIVITY = TableSpec(
    "pool_activity",
    (
        Field("pool_address", "binary", required=True),
        Field("block_date", "date", required=True),
        Field("first_swap", "timestamp", required=True),
        Field("last_swap", "timestamp", required=True),
    ),
    key=("pool_address", "block_date"),
)

POOL_SILENCES = TableSpec(
    "pool_silences",
    (
        Field("pool_address", "binary", required=True),
        Field("silent_from", "timestamp", required=True),
        Field("resumed_at", "timestamp"),
        Field("silent_hours", "double", required=True),
    ),
    key=("pool_address", "silent_from"),
)

SIGNER_SESSIONS = TableSpec(
    "signer_sessions",
    (
        Field("origin", "binary", required=True),
        Field("session_start", "timestamp", required=True),
        Field("session_end", "timestamp", required=True),
        Field("swaps", "bigint", required=True),
        Field("routed_swaps", "bigint", required=True),
    ),
    key=("origin", "session_start"),
    day_of="session_end",
    sort_by=("origin", "session_start"),
    keys_move=True,
    scattered_updates=True,
)


def refresh_facts(
    store: Store,
    source: str | Table,
    pools: LookupSource,
    pace: TriggerConfig = TriggerConfig(),
    same_day_legs: bool = False,
) -> Table:
    """Incrementally enrich the swaps that arrived since the last run. Replays are idempotent.

    Hop numbers include the transaction's legs from earlier batches, which are looked up in the keys
    of the fact table. If all legs of a transaction are known to fall on the same day, as they do on a
    chain without reorgs, ``same_day_legs`` prunes that lookup to the batch's date partitions.
    Stored keys, gas and labels are filtered to the batch's keys and never shuffled in full.
    """

    def process_batch(changes: Changes, batch_id: BatchId) -> None:
        if changes.removed is not None:
            changed_swaps = changes.removed.unionByName(changes.added)
            sync_facts(
                store,
                changes.current,
                resolve_lookup(pools),
                changed_swaps,
                datetime.now(UTC),
                batch_id,
            )
            return
        swaps, count = checkpoint_and_count(
            select_fact_swaps(changes.added, resolve_lookup(pools))
        )
        batch_keys = broadcast_if_small(swaps.select("tx_hash", "trader"), count)
        existing = store.facts.read(
            store.facts.partitions_of(swaps) if same_day_legs else None
        )
        if store.facts.has_files():
            existing = checkpoint(
                existing.select(*LOG_KEY).join(batch_keys, "tx_hash", "left_semi")
            )
        hops = find_new_hops(swaps, existing)
        lookups = store.gas.read(), store.prices.read(), store.labels.read()
        store.facts.append(enrich_swap_subset(hops, batch_keys, *lookups))

    consume_changes(store, source, RAW_SWAPS, store.facts, process_batch, pace)
    return store.facts


def track_hourly_volume(
    store: Store,
    source: str | Table,
    tokens: LookupSource,
    prices: LookupSource,
    pace: TriggerConfig = TriggerConfig(),
) -> Table:
    """Maintain hourly swap counts and volume per pool. A late swap updates its event-time hour."""
    table = store.table(HOURLY_VOLUME)

    def aggregate_hourly(swaps: DataFrame) -> DataFrame:
        return (
            with_usd_volume(swaps, resolve_lookup(tokens), resolve_lookup(prices))
            .groupBy("pool_address", utc_hour("block_time").alias("hour_start"))
            .agg(*build_volume_aggregates(), F.expr("sum(volume_usd) AS volume_usd"))
        )

    def merge_aggregates(hourly_volume: DataFrame) -> DataFrame:
        measures = [
            name for name in HOURLY_VOLUME.columns if name not in HOURLY_VOLUME.key
        ]
        return hourly_volume.groupBy(*HOURLY_VOLUME.key).agg(
            *[F.sum(m).alias(m) for m in measures]
        )

    def process_batch(changes: Changes, batch_id: BatchId) -> None:
        if changes.removed is None:
            table.merge(aggregate_hourly(changes.added), merge_aggregates, batch_id)
        else:
            days, swaps = _read_changed_days(store, changes)
            table.rewrite(days, aggregate_hourly(swaps), batch_id)

    consume_changes(store, source, RAW_SWAPS, table, process_batch, pace)
    return table


def track_pool_inactivity(
    store: Store,
    source: str | Table,
    now: datetime | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> Table:
    """Maintain an alert for every period of more than 24 hours in which a pool had no swaps.

    Such a gap cannot fit within one day, so the only state needed is each pool's first and last swap
    per day. Alerts are recomputed from that state on every trigger, even without new data, since that
    is when gaps grow. Recomputing also retracts alerts that a late swap invalidates. An open gap is
    measured up to ``now``, which defaults to the current time.
    """
    activity = store.table(POOL_ACTIVITY)
    alerts = store.table(POOL_SILENCES)

    def merge_aggregates(daily_activity: DataFrame) -> DataFrame:
        return daily_activity.groupBy(*POOL_ACTIVITY.key).agg(
            F.expr("min(first_swap) AS first_swap"),
            F.expr("max(last_swap) AS last_swap"),
        )

    def aggregate_daily(swaps: DataFrame) -> DataFrame:
        timestamp_exprs = ["block_time AS first_swap", "block_time AS last_swap"]
        return merge_aggregates(
            with_block_date(swaps).selectExpr(*POOL_ACTIVITY.key, *timestamp_exprs)
        )

    def process_batch(changes: Changes, batch_id: BatchId) -> None:
        if changes.removed is None:
            activity.merge(aggregate_daily(changes.added), merge_aggregates, batch_id)
        else:
            days, swaps = _read_changed_days(store, changes)
            unchanged = activity.read().where(
                ~F.col("block_date").cast("string").isin(days)
            )
            activity.replace(unchanged.unionByName(aggregate_daily(swaps)), batch_id)

    def refresh_alerts() -> None:
        alerts.replace(silences(activity.read(), now))

    consume_changes(
        store, source, RAW_SWAPS, activity, process_batch, pace, tick=refresh_alerts
    )
    return alerts


def _read_changed_days(store: Store, changes: Changes) -> tuple[list[str], DataFrame]:
    """Return the days with removed or added swaps, and all current swaps on those days."""
    days = list(
        store.raw_swaps.partitions_of(changes.removed.unionByName(changes.added))
    )
    return days, changes.current.where(utc_date("block_time").cast("string").isin(days))


def silences(activity: DataFrame, now: datetime | None) -> DataFrame:
    """Return inactivity gaps longer than ``MAX_AGE_HOURS``, including any since a pool's latest swap."""
    pool_window = Window.partitionBy("pool_address").orderBy("block_date")
    gaps = activity.select(
        "pool_address",
        F.expr("last_swap AS silent_from"),
        F.lead("first_swap").over(pool_window).alias("resumed_at"),
    )
    gap_end = F.coalesce("resumed_at", F.lit(now), F.current_timestamp())
    gaps_with_duration = gaps.withColumn(
        "silent_hours", hours_between("silent_from", gap_end)
    )
    return gaps_with_duration.where(f"silent_hours > {MAX_AGE_HOURS}")


def track_sessions(
    store: Store,
    source: str | Table,
    pace: TriggerConfig = TriggerConfig(),
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> Table:
    """Maintain each signer's trading sessions. A late swap may extend a session or merge two.

    Only signers in the batch are processed, and only changed sessions are written. The table is
    partitioned by session end date, so sessions that ended well before the batch's first swap are pruned.
    """
    table = store.table(SIGNER_SESSIONS)
    key = list(SIGNER_SESSIONS.key)

    def process_batch(changes: Changes, batch_id: BatchId) -> None:
        if changes.removed is None and not table.has_files():
            table.append(
                merge_sessions(
                    build_partial_sessions(changes.added, gap_seconds), gap_seconds
                ),
                batch_id,
            )
            return
        existing, partial_sessions = _get_affected_sessions(table, changes, gap_seconds)
        sessions = checkpoint(merge_sessions(partial_sessions, gap_seconds))
        upserts = sessions.join(existing, SIGNER_SESSIONS.columns, "left_anti")
        table.patch(upserts, existing.join(sessions, key, "left_anti"), batch_id)

    consume_changes(store, source, RAW_SWAPS, table, process_batch, pace)
    return table


def _get_affected_sessions(
    table: Table, changes: Changes, gap_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the stored sessions that ``changes`` may affect and the partial sessions to rebuild them from."""
    if changes.removed is not None:
        signers = prepare_lookup_table(
            changes.removed.unionByName(changes.added).select("origin").distinct()
        )
        existing, swaps = (
            df.join(signers, "origin", "left_semi")
            for df in (table.read(), changes.current)
        )
        return checkpoint(existing), build_partial_sessions(swaps, gap_seconds)
    partial_sessions, count = checkpoint_and_count(
        build_partial_sessions(changes.added, gap_seconds)
    )
    min_date_expr = utc_date(
        F.expr(f"min(session_start) - INTERVAL {gap_seconds} SECONDS")
    )
    (min_date,) = partial_sessions.select(min_date_expr.cast("string")).first()
    candidates = table.read(
        {day for day in table.partitions() if min_date and day >= min_date}
    )
    existing = checkpoint(
        candidates.join(
            broadcast_if_small(partial_sessions, count), "origin", "left_semi"
        )
    )
    return existing, partial_sessions.unionByName(existing)


def build_partial_sessions(swaps: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each signer's swaps into ``gap_seconds`` buckets, which cannot span two sessions.

    This reduces even the busiest signer to a few dozen rows per day before any sorting.
    """
    return (
        swaps.where("origin IS NOT NULL")
        .groupBy("origin", period_index("block_time", gap_seconds).alias("period"))
        .agg(
            F.expr("min(block_time) AS session_start"),
            F.expr("max(block_time) AS session_end"),
            F.expr("count(*) AS swaps"),
            F.expr("count_if(sender <> origin) AS routed_swaps"),
        )
        .drop("period")
    )


def merge_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge a signer's full and partial sessions that overlap or are at most ``gap_seconds`` apart."""
    signer_window = Window.partitionBy("origin").orderBy("session_start", "session_end")
    previous_end = F.max("session_end").over(
        signer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = seconds_between(previous_end, "session_start") <= gap_seconds
    with_starts = partial_sessions.withColumn(
        "opens", F.when(is_same_session, None).otherwise(F.col("session_start"))
    )
    return (
        with_starts.withColumn("session_start", F.max("opens").over(signer_window))
        .groupBy("origin", "session_start")
        .agg(
            F.expr("max(session_end) AS session_end"),
            F.expr("sum(swaps) AS swaps"),
            F.expr("sum(routed_swaps) AS routed_swaps"),
        )
    )
