"""Incrementally read landed files or table changes and pass them to a batch handler."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from swapmill.schemas import TableSpec
from swapmill.store import BatchId, Changes, Store, Table

Transform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, BatchId], None]

# A lookup table. Pass a callable to reload it for every micro-batch.
LookupSource = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a stream.

    Without ``interval``, the stream processes all available files and terminates. With one, such
    as ``"30 seconds"``, it polls for new files until stopped. Each micro-batch is limited to
    ``max_files`` files if set, and otherwise to approximately ``max_bytes``.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 256 << 30


def resolve_lookup(lookup: LookupSource) -> DataFrame:
    """Return the lookup table's DataFrame, reloading it if ``lookup`` is a callable."""
    return lookup() if callable(lookup) else lookup


def read_stream(
    spark: SparkSession, path: str, spec: TableSpec, trigger: TriggerConfig
) -> DataFrame:
    """Stream Parquet data from ``path``, which may be a single file or a landing directory."""
    if trigger.max_files:
        rate_limit = {"maxFilesPerTrigger": trigger.max_files}
    else:
        rate_limit = {"maxBytesPerTrigger": trigger.max_bytes}
    # By default Spark ignores files a week older than the newest, which could drop late-arriving copies.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **rate_limit
    )
    return reader.schema(spec.ddl).parquet(path)


def run_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    trigger: TriggerConfig,
    tick: Callable[[], object] = lambda: None,
) -> None:
    """Run ``handler`` on each micro-batch of ``stream_df``, resuming from the checkpoint for ``name``.

    On restart, Spark replays the unfinished batch with the same ID, so ``handler`` must either be
    idempotent or pass the ID to its writes. ``tick`` is called once per interval and on
    termination, even if no data arrived, but never concurrently with a batch.
    """
    batch_lock = threading.Lock()

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Losing the checkpoint resets batch numbers but also changes the query ID, so batch IDs stay unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with batch_lock:
            handler(batch_df, BatchId(f"{name}/{query_id}", batch_number))

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    poll_seconds = _interval_seconds(store.spark, trigger)
    writer = stream_df.writeStream.option(
        "checkpointLocation", store.stream_checkpoint(name)
    )
    query = writer.trigger(**trigger_options).foreachBatch(process_batch).start()
    try:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(poll_seconds) is not False
            with batch_lock:
                tick()
    finally:
        query.stop()


def consume_changes(
    store: Store,
    source: str | Table,
    spec: TableSpec,
    target: Table,
    handler: Callable[[Changes, BatchId], None],
    trigger: TriggerConfig,
    tick: Callable[[], object] = lambda: None,
) -> None:
    """Pass changes from a landing path or table to ``handler``, which updates ``target``.

    A landing path is append-only. A table is diffed between versions, so adopted, updated and deleted
    rows are included too. ``target`` records the last processed source version as its batch number.
    """
    if isinstance(source, str):
        stream_df = read_stream(store.spark, source, spec, trigger)
        run_stream(
            store,
            target.spec.name,
            stream_df,
            lambda df, batch_id: handler(Changes(df), batch_id),
            trigger,
            tick,
        )
        return
    stream_name = f"tables/{source.spec.name}"
    poll_seconds = _interval_seconds(store.spark, trigger)
    while True:
        from_version = target.last_batch(stream_name) or 0
        to_version = source.version()
        if to_version > from_version:
            handler(
                source.changes(from_version, to_version),
                BatchId(stream_name, to_version),
            )
            target.acknowledge(BatchId(stream_name, to_version))
        tick()
        if poll_seconds is None:
            return
        time.sleep(poll_seconds)


def _interval_seconds(spark: SparkSession, trigger: TriggerConfig) -> float | None:
    if not trigger.interval:
        return None
    millis_query = "SELECT unix_millis(timestamp_millis(0) + CAST(? AS interval))"
    return max(spark.sql(millis_query, [trigger.interval]).first()[0], 1) / 1000
