"""Find text segments that documents may share, and assign equal substrings the same partition key.

An index of the whole corpus does not fit in one task, so the corpus is first partitioned by content.
Every window of the requested length has an *anchor* (minimizer): the minimum hash of its k-grams
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window whose
anchor occurs in only one document cannot be a repeat. Every other anchor derives its partition key
(``home``) from one of its occurrences. Adjacent anchors usually get the same key, so copied passages
are shuffled as long segments.

Anchors are shuffled as packed arrays between document *groups* and hash *buckets*. Each group
deduplicates its anchors before the shuffle. A hash collision only produces extra candidate text.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.llm import text
from swapmill.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_offsets,
    changes,
    sliding_uint64_view,
    mix64,
    concat_ranges,
    find_run_offsets,
)

# Target average bytes of input text per document group and per anchor bucket.
_GROUP_BYTES = 6 << 20
_BUCKET_BYTES = 12 << 20

# A partition key identifies a document chunk of this size, so long documents spread over many keys.
_BYTES_PER_PARTITION_KEY = 4096

# Short segments limit the index's suffix sort depth. Consecutive segments overlap by length - 1 bytes.
_WINDOWS_PER_SEGMENT = 400

_HALF_WORD_BITS = np.uint64(32)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_SHARED_FLAG = np.uint64(1)
_PACKED_RECORDS_SCHEMA = "group long, bucket long, records binary"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. ``addresses`` packs its bucket and 32 hash bits."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    addresses: np.ndarray


def find_shared_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return segments that cover, exactly once, each ``length``-byte window that may occur in multiple documents.

    ``texts`` must have ``doc_id``, ``text_hash`` and ``text``. Each output row has ``doc_id``,
    ``text_hash``, the segment's bytes (``piece``), its byte offset (``start``) and its partition key
    (``home``). Equal windows fall in segments with the same partition key.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_groups, num_buckets = (
        max(shuffle_partitions, ceil(total_bytes / size))
        for size in (_GROUP_BYTES, _BUCKET_BYTES)
    )

    def emit_anchors(documents: pa.Table) -> pa.Table:
        return _build_anchor_records(
            documents, _compute_anchor_runs(documents, length, num_buckets)
        )

    def extract_segments(documents: pa.Table, assignments: pa.Table) -> pa.Table:
        return _extract_shared_segments(
            documents,
            _compute_anchor_runs(documents, length, num_buckets),
            assignments,
            length,
        )

    partitioned = texts.withColumn(
        "group", F.pmod(F.xxhash64("doc_id"), F.lit(num_groups))
    ).repartition("group")
    anchor_records = partitioned.groupBy("group").applyInArrow(
        emit_anchors, _PACKED_RECORDS_SCHEMA
    )
    assignments = anchor_records.groupBy("bucket").applyInArrow(
        _assign_anchor_partitions, _PACKED_RECORDS_SCHEMA
    )
    cogrouped = partitioned.groupBy("group").cogroup(assignments.groupBy("group"))
    return cogrouped.applyInArrow(
        extract_segments,
        "home long, doc_id long, text_hash long, start long, piece binary",
    )


def _compute_anchor_runs(
    documents: pa.Table, length: int, num_buckets: int
) -> _AnchorRuns:
    batch_results, row_offset = [], 0
    for batch, texts in text.iter_text_slices(documents.to_batches(), 1 << 15):
        min_hashes = _window_min_hashes(texts.values, length)
        window_ends = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
        is_run_start = changes(min_hashes)
        is_run_start[texts.bounds] = is_run_start[window_ends] = True
        run_offsets = find_run_offsets(is_run_start)
        rows = np.searchsorted(texts.bounds[:-1], run_offsets[:-1], "right") - 1
        valid_runs = np.flatnonzero(run_offsets[:-1] < window_ends[rows])
        rows = rows[valid_runs]
        starts = run_offsets[valid_runs]
        hashes = mix64(min_hashes[starts])
        addresses = (hashes >> _HALF_WORD_BITS) % np.uint64(
            num_buckets
        ) << _HALF_WORD_BITS | hashes & _LOW_32_BITS_MASK
        batch_results.append(
            (
                rows + row_offset,
                starts - texts.bounds[rows],
                np.diff(run_offsets)[valid_runs],
                addresses,
            )
        )
        row_offset += len(batch)
    return _AnchorRuns(*map(np.concatenate, zip(*batch_results)))


def _window_min_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum k-gram hash of the window at each position, including the end position."""
    # K-grams just over half a window long rarely match by chance, and give about one anchor
    # per dozen 50-byte windows.
    gram_bytes = max(8, length * 9 // 16)
    packed = sliding_uint64_view(np.append(data, np.zeros(length, np.uint8))).copy()
    grams_per_window = length - gram_bytes + 1
    hashes = np.zeros(len(data) + grams_per_window, np.uint64)
    for offset in (*range(0, gram_bytes - 8, 8), gram_bytes - 8):
        hashes += packed[offset : offset + len(hashes)]
        hashes ^= hashes >> _HALF_WORD_BITS
        hashes *= GOLDEN_RATIO_64
    grams_covered = 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        grams_covered += step
    return hashes


def _build_anchor_records(documents: pa.Table, anchors: _AnchorRuns) -> pa.Table:
    """Build one packed record per distinct anchor.

    A record holds the anchor's 32-bit hash, a candidate partition key, and a flag that is set if the
    anchor occurs in multiple documents of this group.
    """
    order = np.argsort(anchors.addresses)
    doc_ids = documents["doc_id"].to_numpy()[anchors.rows[order]]
    addresses = anchors.addresses[order]
    first_indices = np.flatnonzero(changes(addresses))
    chunk_indices = (anchors.starts[order] // _BYTES_PER_PARTITION_KEY).astype(
        np.uint64
    )
    candidate_keys = (
        np.minimum.reduceat(
            mix64(mix64(doc_ids) + chunk_indices) >> _HALF_WORD_BITS, first_indices
        )
        & ~_SHARED_FLAG
    )
    is_shared = np.minimum.reduceat(doc_ids, first_indices) < np.maximum.reduceat(
        doc_ids, first_indices
    )
    buckets = (addresses[first_indices] >> _HALF_WORD_BITS).astype(np.int64)
    records = RaggedArray(
        addresses[first_indices] << _HALF_WORD_BITS | candidate_keys | is_shared,
        find_run_offsets(changes(buckets)),
    )
    return pa.table(
        {
            "group": np.full(len(records.sizes), documents["group"][0].as_py()),
            "bucket": buckets[records.bounds[:-1]],
            "records": records.to_binary(),
        }
    )


def _assign_anchor_partitions(parcels: pa.Table) -> pa.Table:
    """Return the records of anchors found in multiple documents, each with its smallest candidate key."""
    records = RaggedArray.from_binary(parcels["records"], np.uint64)
    order = np.argsort(records.values)
    sorted_records = records.values[order]
    anchor_offsets = find_run_offsets(changes(sorted_records >> _HALF_WORD_BITS))
    assigned = np.empty_like(sorted_records)
    assigned[order] = np.repeat(
        sorted_records[anchor_offsets[:-1]] | (np.diff(anchor_offsets) > 1),
        np.diff(anchor_offsets),
    )
    shared_records = RaggedArray(assigned, records.bounds).where(
        assigned & _SHARED_FLAG
    )
    assignments = parcels.select(["group", "bucket"]).append_column(
        "records", shared_records.to_binary()
    )
    return assignments.filter(shared_records.sizes > 0)


def _extract_shared_segments(
    documents: pa.Table, anchors: _AnchorRuns, assignments: pa.Table, length: int
) -> pa.Table:
    """Extract the text covered by shared anchors, as segments with one partition key each."""
    assignments = assignments.sort_by("bucket")
    records = RaggedArray.from_binary(assignments["records"], np.uint64)
    buckets = assignments["bucket"].to_numpy().astype(np.uint64)[records.rows]
    shared_addresses = np.append(
        buckets << _HALF_WORD_BITS | records.values >> _HALF_WORD_BITS, ~np.uint64(0)
    )
    record_indices = np.searchsorted(shared_addresses, anchors.addresses)
    shared_runs = np.flatnonzero(shared_addresses[record_indices] == anchors.addresses)
    partition_keys = mix64(
        records.values[record_indices[shared_runs]] & _LOW_32_BITS_MASK
    ).view(np.int64)

    rows = anchors.rows[shared_runs]
    gaps = shared_runs - np.arange(len(shared_runs))
    span_offsets = find_run_offsets(
        changes(partition_keys) | changes(rows) | changes(gaps)
    )
    window_counts = RaggedArray(anchors.windows[shared_runs], span_offsets).sums()
    segment_counts = -(-window_counts // _WINDOWS_PER_SEGMENT)
    window_offsets = (
        concat_ranges(np.zeros_like(segment_counts), segment_counts)
        * _WINDOWS_PER_SEGMENT
    )
    first_runs = np.repeat(span_offsets[:-1], segment_counts)
    rows = rows[first_runs]
    starts = anchors.starts[shared_runs[first_runs]] + window_offsets
    sizes = (
        np.minimum(
            np.repeat(window_counts, segment_counts) - window_offsets,
            _WINDOWS_PER_SEGMENT,
        )
        + length
        - 1
    )

    texts = RaggedArray.from_binary(documents["text"])
    offsets = (texts.bounds[rows] + starts).tolist()
    content = b"".join(
        texts.values[offset : offset + size]
        for offset, size in zip(offsets, sizes.tolist())
    )
    return pa.table(
        {
            "home": partition_keys[first_runs],
            "doc_id": documents["doc_id"].take(rows),
            "text_hash": documents["text_hash"].take(rows),
            "start": starts,
            "piece": RaggedArray(
                np.frombuffer(content, np.uint8), sizes_to_offsets(sizes)
            ).to_binary(),
        }
    )
