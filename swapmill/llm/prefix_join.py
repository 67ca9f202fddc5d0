"""Sort-merge range join that matches keys to their prefixes.

In sorted order, each prefix opens an interval containing exactly the keys that start with it, and any
two such intervals are either nested or disjoint. A single pass with a stack of open prefixes
therefore finds all matches. Neither side is broadcast, so both may be arbitrarily large.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.llm.runtime import prepare_session
from swapmill.scratch import checkpoint

# (prefix, value) pairs for the open prefixes, from outermost to innermost.
PrefixStack = list[tuple[bytes, Any]]


def join_on_prefix(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each ``probe`` to the ``value`` of every ``prefixes`` row whose ``key`` is a prefix of its own.

    Keys are strings. Keys and values must be non-null, and keys must be unique in ``prefixes``.
    """
    spark = prepare_session(probes.sparkSession)
    combined = probes.select("key", "probe").unionByName(
        prefixes.select("key", "value"), True
    )
    # Sort a prefix before probes with the same key. The hash spreads a hot key across partitions.
    sorted_df = combined.withColumn("key", F.col("key").cast("binary")).orderBy(
        "key", F.isnull("value"), F.xxhash64("probe")
    )
    partitioned_df = checkpoint(sorted_df.withColumn("part", F.spark_partition_id()))
    initial_stacks = spark.sparkContext.broadcast(
        _compute_initial_stacks(partitioned_df)
    )

    def join_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = None
        for batch in batches:
            stack = (
                list(initial_stacks.value[batch["part"][0].as_py()])
                if stack is None
                else stack
            )
            row_indices, values = [], []
            for row_index, (key, value) in enumerate(
                zip(batch["key"].to_pylist(), batch["value"].to_pylist())
            ):
                _advance_stack(stack, key, value)
                if value is None:
                    row_indices += [row_index] * len(stack)
                    values += [prefix_value for _, prefix_value in stack]
            matched_probes = batch["probe"].take(pa.array(row_indices, pa.int64()))
            yield pa.record_batch(
                {
                    "probe": matched_probes,
                    "value": pa.array(values, batch["value"].type),
                }
            )

    return partitioned_df.mapInArrow(
        join_partition, combined.select("probe", "value").schema
    )


def _advance_stack(stack: PrefixStack, key: bytes, value: Any) -> None:
    """Pop prefixes that do not match ``key``, then push ``key`` if it is a prefix (has a ``value``)."""
    while stack and not key.startswith(stack[-1][0]):
        stack.pop()
    if value is not None:
        stack.append((key, value))


def _compute_initial_stacks(partitioned_df: DataFrame) -> dict[int, PrefixStack]:
    """Return, for each partition, the stack of prefixes left open by earlier partitions.

    Each partition emits only its final stack and last key, so the data collected to the driver does
    not grow with the row count.
    """

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stack, batch = [], None
        for batch in batches:
            prefixes = batch.filter(batch["value"].is_valid())
            for key, value in zip(
                prefixes["key"].to_pylist(), prefixes["value"].to_pylist()
            ):
                _advance_stack(stack, key, value)
        if batch is not None:
            partition_id = batch["part"][0].as_py()
            entries = [*stack, (batch["key"][-1].as_py(), None)]
            rows = [
                {"part": partition_id, "key": key, "value": value}
                for key, value in entries
            ]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    keys_df = partitioned_df.select("part", "key", "value")
    summaries = defaultdict(list)
    for row in keys_df.mapInArrow(summarise_partition, keys_df.schema).collect():
        summaries[row.part].append(
            (bytes(row.key), row.asDict(recursive=True)["value"])
        )
    initial_stacks, stack = {}, []
    for partition_id in sorted(summaries):
        initial_stacks[partition_id] = list(stack)
        for key, value in summaries[partition_id]:
            _advance_stack(stack, key, value)
    return initial_stacks
