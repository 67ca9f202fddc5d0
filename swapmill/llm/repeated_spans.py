"""Exact substring deduplication across documents, using run-length indexes.

``shared_stretches`` splits potentially duplicated text into segments so that equal substrings have
the same partition key (``home``). The segments are sorted by that key, and each task builds one
``RunIndex`` per shard, streams its matching statistics and flags the substrings that also occur in
a document with a smaller id.

A skewed key, such as that of a passage found in a third of the corpus, can span several shards.
Each shard then resolves its local duplicates, and only its first occurrences are compared across shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.llm import text
from swapmill.llm.arrays import RaggedArray, sizes_to_offsets
from swapmill.llm.run_index import RunIndex
from swapmill.llm.runtime import (
    ROW_KEY,
    deduplicate_texts,
    checkpoint,
    select_texts,
    with_row_key,
)
from swapmill.llm.shared_stretches import find_shared_segments

DEFAULT_INDEX_BYTES = 1 << 18


def find_repeats(
    documents: DataFrame, min_bytes: int = 50, index_bytes: int = DEFAULT_INDEX_BYTES
) -> DataFrame:
    """Return the byte ranges ``[start, end)`` that also occur in a document with a smaller id.

    The ranges may overlap.
    """
    segments = checkpoint(
        find_shared_segments(with_row_key(deduplicate_texts(documents)), min_bytes)
    )
    shard_results = checkpoint(
        segments.orderBy("home", "doc_id", "start").mapInArrow(
            partial(
                _find_repeats_in_batches, length=min_bytes, index_bytes=index_bytes
            ),
            "doc_id long, text_hash long, start long, end long, undecided binary",
        )
    )
    unresolved = shard_results.where("undecided IS NOT NULL")
    doc_id_ranges = unresolved.groupBy("undecided").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    cross_shard_repeats = unresolved.join(
        checkpoint(doc_id_ranges.where("first < last")), "undecided"
    ).where("doc_id > first")
    span_columns = [*ROW_KEY, "start", "end"]
    return (
        shard_results.where("undecided IS NULL")
        .select(span_columns)
        .union(cross_shard_repeats.select(span_columns))
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = 50, index_bytes: int = DEFAULT_INDEX_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes for each row.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in a document
    with a smaller id. Substrings are matched against the original input and never cross document
    boundaries, and repeats within one document are ignored. The result is exact for texts of any
    length. A range boundary may fall inside a multi-byte character, so ``kept`` is binary.

    A null text is treated as empty. Rows with a null id are left intact and cause no removals from
    other rows. Rows that share an id are not deduplicated against each other, and each gets its own
    result.
    """
    repeats = find_repeats(documents, min_bytes, index_bytes)
    repeats_by_row = repeats.groupBy(ROW_KEY).agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS repeats")
    )
    return (
        with_row_key(select_texts(documents))
        .join(repeats_by_row, ROW_KEY, "left")
        .mapInArrow(
            _remove_byte_ranges,
            "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        )
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield shards of about ``shard_bytes`` bytes, each with a mask of segments whose key may span shards."""
    pending, split_keys = None, []
    for batch in batches:
        if pending is None:
            pending = batch
            split_keys = [batch["home"][0].as_py()]
        else:
            pending = pa.concat_batches([pending, batch])
        partition_keys = pending["home"].to_numpy()
        offsets = RaggedArray.from_binary(pending["piece"]).bounds
        start = 0
        while (
            max_end := int(np.searchsorted(offsets, offsets[start] + shard_bytes))
        ) < len(partition_keys):
            end = int(np.searchsorted(partition_keys, partition_keys[max_end]))
            if end <= start:
                end = max_end
                split_keys = [partition_keys[max_end]]
            yield pending.slice(start, end - start), np.isin(
                partition_keys[start:end], split_keys
            )
            start = end
        pending = pending.slice(start)
    if pending is not None:
        partition_keys = pending["home"].to_numpy()
        yield pending, np.isin(partition_keys, [*split_keys, partition_keys[-1]])


def _find_repeats_in_batches(
    batches: Iterable[pa.RecordBatch], length: int, index_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard, has_split_key in _iter_shards(batches, index_bytes):
        segments = RaggedArray.from_binary(shard["piece"])
        doc_ids = shard["doc_id"].to_numpy()
        is_repeat = RunIndex(segments).earliest_owners(doc_ids, length) < np.repeat(
            doc_ids, segments.sizes
        )
        repeat_spans = text.mask_to_spans(is_repeat, segments.bounds)
        null_substrings = pa.nulls(len(repeat_spans.starts), pa.binary())
        yield _to_document_ranges(
            shard,
            segments,
            repeat_spans.starts,
            repeat_spans.ends + length - 1,
            null_substrings,
        )

        starts = np.flatnonzero(np.repeat(has_split_key, segments.sizes) & ~is_repeat)
        starts = starts[
            starts + length
            <= segments.bounds[np.searchsorted(segments.bounds, starts, "right")]
        ]
        substring_bytes = sliding_window_view(segments.values, length)[starts].ravel()
        unresolved = RaggedArray(
            substring_bytes, np.arange(len(starts) + 1) * length
        ).to_binary()
        yield _to_document_ranges(shard, segments, starts, starts + length, unresolved)


def _to_document_ranges(
    shard: pa.RecordBatch,
    segments: RaggedArray,
    starts: np.ndarray,
    ends: np.ndarray,
    unresolved: pa.Array,
) -> pa.RecordBatch:
    """Convert shard-relative byte ranges to ranges in the source documents."""
    rows = np.searchsorted(segments.bounds, starts, "right") - 1
    offsets = shard["start"].to_numpy()[rows] - segments.bounds[rows]
    key_columns = {name: shard[name].take(rows) for name in ROW_KEY}
    return pa.record_batch(
        key_columns
        | {"start": starts + offsets, "end": ends + offsets, "undecided": unresolved}
    )


def _remove_byte_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text.iter_text_slices(batches):
        repeats = batch["repeats"].flatten()
        offsets = np.repeat(
            texts.bounds[:-1], batch["repeats"].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (
            (repeats.field(name).to_numpy() + offsets).tolist()
            for name in ("start", "end")
        )
        is_removed = np.zeros(len(texts.values), bool)
        for start, end in zip(starts, ends):
            is_removed[start:end] = True
        spans = text.mask_to_spans(is_removed, texts.bounds)
        span_lengths = RaggedArray(spans.ends - spans.starts, spans.bounds)
        offsets = texts.bounds[span_lengths.rows]
        removed = pa.StructArray.from_arrays(
            [spans.starts - offsets, spans.ends - offsets], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.sizes,
                "removed": RaggedArray(removed, spans.bounds).to_lists(),
                "kept": RaggedArray(
                    texts.values[~is_removed],
                    sizes_to_offsets(texts.sizes - span_lengths.sums()),
                ).to_binary(),
            }
        )
