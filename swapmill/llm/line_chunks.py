"""Deduplicate repeated blocks of lines across a corpus using content-defined chunking.

A rolling hash over the last few line hashes determines chunk boundaries. Boundaries depend only on
local context, so a block is split the same way wherever it appears, and an inserted line affects
only the adjacent chunks. Chunk fingerprints only identify candidates: a chunk is removed only if it
is byte-identical to an earlier one.

A line that is unique in the corpus would prevent its chunk from matching any other. The rolling hash
therefore runs over the *segments* between unique lines, so even a short block is matched in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapmill.llm import text
from swapmill.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    changes,
    mix64,
    find_run_offsets,
)
from swapmill.llm.runtime import (
    ROW_KEY,
    select_texts_with_id,
    checkpoint,
    checkpoint_and_count,
    checkpoint_for_join,
    make_unique_column_name,
    with_row_key,
)
from swapmill.llm.sieve import split_by_candidate_ids
from swapmill.scratch import broadcast_if_small

_CHUNK_COLUMNS = [*ROW_KEY, "first_line", "n_lines"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    The hash of the last ``window_lines`` lines marks a candidate boundary after one in ``cut_one_in``
    lines. It is accepted unless a preceding candidate or a segment edge is less than ``min_lines`` away;
    the defaults give an average chunk size of four lines. Only chunks with at least ``min_lines``
    non-blank lines can be removed. Fewer ``fingerprint_bits`` produce more duplicate candidates but
    never change the result.
    """

    window_lines: int = 2
    cut_one_in: int = 2
    min_lines: int = 2
    fingerprint_bits: int = 64


def find_chunks(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return chunks eligible for removal, with ``first_line`` (zero-based), ``n_lines`` and ``fingerprint``."""
    texts = with_row_key(select_texts_with_id(documents))
    hashed = checkpoint(
        texts.mapInArrow(_hash_lines, "doc_id long, text_hash long, hashes array<long>")
    )
    lines = hashed.select(*ROW_KEY, F.posexplode("hashes").alias("line", "hash"))
    # Compare locations instead of counting, so duplicate rows don't make their lines look repeated.
    location_hash = F.xxhash64(*ROW_KEY, "line")
    repeated_hashes = (
        lines.groupBy("hash")
        .agg((F.min(location_hash) < F.max(location_hash)).alias("recurs"))
        .where("recurs")
    )
    repeated_lines = lines.join(
        checkpoint_for_join(repeated_hashes.select("hash")), "hash"
    )
    lines_by_row = repeated_lines.groupBy(ROW_KEY).agg(
        F.expr("sort_array(collect_set((line, hash))) AS lines")
    )
    return lines_by_row.mapInArrow(
        partial(_split_into_chunks, chunking=chunking),
        "doc_id long, text_hash long, first_line int, n_lines int, fingerprint long",
    )


def find_repeated_chunks(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return chunks that are byte-identical to an earlier chunk, where order is by id and then line."""
    chunks = checkpoint(find_chunks(documents, chunking))
    repeated_fingerprints = checkpoint_for_join(
        chunks.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    candidates, n_candidates = checkpoint_and_count(
        chunks.join(repeated_fingerprints, "fingerprint").select(_CHUNK_COLUMNS)
    )

    def add_chunk_content(lines: Column) -> Column:
        return F.transform(
            "chunks",
            lambda chunk: chunk.withField(
                "content",
                F.array_join(F.slice(lines, chunk.first_line + 1, chunk.n_lines), "\n"),
            ),
        )

    candidate_docs, _ = split_by_candidate_ids(
        select_texts_with_id(documents), candidates, n_candidates
    )
    docs_with_chunks = with_row_key(candidate_docs).join(
        _collect_chunks_by_row(candidates, n_candidates), ROW_KEY
    )
    chunk_contents = docs_with_chunks.select(
        *ROW_KEY, F.inline(_apply_to_lines(F.col("text"), add_chunk_content))
    )
    # Grouping compares exact bytes, and with partial aggregation each task shuffles one copy of even a hot key.
    first_occurrences = chunk_contents.groupBy("content").agg(
        F.min(F.struct(*_CHUNK_COLUMNS)).alias("first")
    )
    return candidates.join(
        first_occurrences.select("first.*"), _CHUNK_COLUMNS, "left_anti"
    )


def remove_repeated_chunks(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_removed_chunks`` and ``n_removed_lines`` per row.

    The first occurrence of each chunk is kept, so no line disappears from the corpus entirely. A block
    with no blank lines that sits between unique lines is fully removed wherever it later does so again.

    Texts are never truncated and may end up empty. Null texts, empty texts and rows with a null id are
    unchanged. Rows with the same id and text count as one document and all get the same result.
    """
    annotated, chunks = _with_chunks_to_remove(
        documents.select("doc_id", "text"), chunking
    )
    return annotated.select(
        "doc_id",
        _remove_chunks_from_text(F.col("text"), chunks).alias("text"),
        F.coalesce(F.array_size(chunks), F.lit(0))
        .cast("long")
        .alias("n_removed_chunks"),
        F.coalesce(
            F.aggregate(
                chunks, F.lit(0).cast("long"), lambda acc, chunk: acc + chunk.n_lines
            ),
            F.lit(0),
        ).alias("n_removed_lines"),
    )


def deduplicate_chunks(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove repeated chunks and drop documents that become blank as a result, preserving all columns."""
    annotated, chunks = _with_chunks_to_remove(documents, chunking)
    cleaned = annotated.withColumn(
        "text", _remove_chunks_from_text(F.col("text"), chunks)
    )
    filtered = cleaned.where(chunks.isNull() | F.col("text").rlike(r"\S"))
    return filtered.drop(*annotated.columns[len(documents.columns) :])


def _collect_chunks_by_row(chunks: DataFrame, n_chunks: int) -> DataFrame:
    """Collect a sorted ``chunks`` array per row, broadcasting the result if ``n_chunks`` is small enough."""
    sorted_chunks = F.sort_array(F.collect_set(F.struct("first_line", "n_lines")))
    return broadcast_if_small(
        chunks.groupBy(ROW_KEY).agg(sorted_chunks.alias("chunks")), n_chunks
    )


def _with_chunks_to_remove(
    documents: DataFrame, chunking: ChunkingConfig
) -> tuple[DataFrame, Column]:
    """Return the documents with temporary columns appended, and the column listing the chunks to remove."""
    repeated, n_repeated = checkpoint_and_count(
        find_repeated_chunks(documents, chunking)
    )
    removals = _collect_chunks_by_row(repeated, n_repeated)
    temp_columns = [
        make_unique_column_name(documents, name) for name in removals.columns
    ]
    doc_id, text_hash, chunks = map(F.col, temp_columns)
    join_condition = (F.col("doc_id") == doc_id) & (F.xxhash64("text") == text_hash)
    candidate_docs, unaffected_docs = split_by_candidate_ids(
        documents, repeated, n_repeated
    )
    joined = candidate_docs.join(removals.toDF(*temp_columns), join_condition, "left")
    return (
        joined.union(
            unaffected_docs.select(
                "*", *[F.lit(None).alias(name) for name in temp_columns]
            )
        ),
        chunks,
    )


def _apply_to_lines(text_col: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a text's lines, splitting only once however often ``func`` references them."""
    return F.transform(F.array(F.split(text_col, "\n")), lambda lines: func(lines))[0]


def _remove_chunks_from_text(text_col: Column, chunks: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        chunk_ends = F.transform(chunks, lambda chunk: chunk.first_line + chunk.n_lines)
        starts = F.array_prepend(chunk_ends, 0)
        ends = F.array_append(chunks.first_line, F.size(lines))
        gaps = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(gaps), "\n")

    return F.when(chunks.isNull(), text_col).otherwise(
        _apply_to_lines(text_col, join_remaining_lines)
    )


def _hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with its line ``hashes``, whose lowest bit is set if the line contains a word."""
    for rows, texts in text.iter_text_slices(batches):
        lines = text.line_spans(texts)
        hashes = text.span_hashes(texts, lines).values << 1 | text.has_word(
            lines, text.word_spans(texts)
        )
        hash_lists = RaggedArray(hashes.view(np.int64), lines.bounds).to_lists()
        yield rows.drop_columns("text").append_column("hashes", hash_lists)


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], chunking: ChunkingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = batch["lines"].flatten()
        row_indices = batch["lines"].value_parent_indices().to_numpy()
        line_numbers = lines.field("line").to_numpy()
        hashes = lines.field("hash").to_numpy().view(np.uint64)
        positions = np.arange(len(lines))
        segments = RaggedArray(
            hashes,
            find_run_offsets(changes(row_indices) | changes(line_numbers - positions)),
        )
        chunks = RaggedArray(
            hashes, find_run_offsets(_mark_chunk_starts(segments, chunking))
        )
        chunk_starts = chunks.bounds[:-1]
        offsets = (positions - chunk_starts[chunks.rows]).astype(np.uint64)
        fingerprints = np.add.reduceat(
            mix64(hashes + offsets * GOLDEN_RATIO_64), chunk_starts
        )
        columns = {
            "doc_id": batch["doc_id"].take(row_indices[chunk_starts]),
            "text_hash": batch["text_hash"].take(row_indices[chunk_starts]),
            "first_line": line_numbers[chunk_starts],
            "n_lines": chunks.sizes.astype(np.int32),
            "fingerprint": (fingerprints >> 64 - chunking.fingerprint_bits).view(
                np.int64
            ),
        }
        yield pa.record_batch(columns).filter(
            np.add.reduceat(hashes & 1, chunk_starts) >= chunking.min_lines
        )


def _mark_chunk_starts(segments: RaggedArray, chunking: ChunkingConfig) -> np.ndarray:
    """Return a mask of the lines that start a chunk, given the line hashes of each segment."""
    segment_indices = segments.rows
    offsets = np.arange(len(segment_indices)) - segments.bounds[segment_indices]
    rolling_hash = np.zeros(len(segment_indices), np.uint64)
    for lag in range(1, chunking.window_lines + 1):
        rolling_hash = rolling_hash * GOLDEN_RATIO_64 + np.roll(
            segments.values, lag
        ) * (offsets >= lag)
    is_candidate = mix64(rolling_hash) % np.uint64(chunking.cut_one_in) == 0
    is_boundary = is_candidate & (
        np.minimum(offsets, segments.sizes[segment_indices] - offsets)
        >= chunking.min_lines
    )
    for lag in range(1, chunking.min_lines):
        is_boundary &= ~np.roll(is_candidate, lag)
    return is_boundary | (offsets == 0)
