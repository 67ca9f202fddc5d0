"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A short benchmark item and a long document have near-zero Jaccard similarity, even when the document
contains the item. As in LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, so
that containment maps to a known MinHash collision probability. For each partition, documents are split
into windows no larger than its items. Under a given hash function, an item's minimum shingle is in the
document with probability equal to the containment, and is then also the minimum of its window with
probability at least 0.5. This holds regardless of document length and shingle position, and determines
the number of hash functions. Every candidate is verified by exact containment in the full document.

The corpus is never shuffled: the items are broadcast in size-bounded blocks.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.llm import text
from swapmill.llm.arrays import (
    RaggedArray,
    changes,
    generate_odd_multipliers,
    concat_ranges,
    find_run_offsets,
)
from swapmill.llm.runtime import checkpoint, select_texts
from swapmill.llm.sieve import exclude_doc_ids

# Larger items also use this window size, which can only improve their recall.
_MAX_WINDOW_SIZE = 64

_SHINGLES_PER_BATCH = 1 << 16
_WORD_BYTES = text.byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings that determine when a document contains a benchmark item.

    A document matches if it has at least a ``threshold`` fraction of the item's distinct shingles of
    ``shingle_words`` words. The false negative probability is at most ``miss_chance``. A benchmark
    larger than ``block_bytes`` is split into blocks of that size, with one corpus scan per block.
    """

    threshold: float = 0.5
    shingle_words: int = 5
    miss_chance: float = 1e-6
    block_bytes: int = 16 << 20

    @property
    def hashes(self) -> int:
        return ceil(log(self.miss_chance) / log(1 - self.threshold / 2))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return each matching ``doc_id`` and benchmark ``item_id`` pair with its exact ``containment``.

    Matching ignores case and punctuation, and texts are never truncated. Null texts and texts without
    words never match. An item shorter than one shingle is too common to indicate contamination, so it
    only matches a document consisting of exactly those words. Null ids are preserved, and duplicate
    id pairs are reported once with their maximum containment.
    """
    texts = select_texts(documents).withColumn("text", F.lower("text"))
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "lower(text) AS text"
    ).distinct()
    block_matches = [
        checkpoint(_search_index(texts, ItemIndex(block.toArrow(), config)))
        for block in _split_into_blocks(items, config)
    ]
    leaks = reduce(DataFrame.union, block_matches)
    return leaks.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``item_id`` and ``containment`` per row.

    Ties are broken by smallest item id, and clean documents have a containment of 0. See ``find_leaks``.
    """
    leaks_by_doc = find_leaks(documents, benchmark, config).groupBy(
        F.col("doc_id").alias("holder")
    )
    best_matches = leaks_by_doc.agg(
        F.expr("count(*) AS n_items"),
        F.expr("min_by(item_id, struct(-containment, item_id)) AS item_id"),
        F.expr("max(containment) AS containment"),
    )
    doc_ids = select_texts(documents).select("doc_id")
    return doc_ids.join(best_matches, F.expr("doc_id <=> holder"), "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(containment, 0) AS containment",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop documents whose id is reported by ``find_leaks``, preserving all columns."""
    return exclude_doc_ids(
        documents, find_leaks(documents, benchmark, config).select("doc_id").distinct()
    )


def _split_into_blocks(items: DataFrame, config: ContainmentConfig) -> list[DataFrame]:
    """Hash-partition the items into blocks whose measured size is at most ``block_bytes`` plus one item."""
    item_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 4 * config.hashes
    num_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= config.block_bytes:
            return [items.where(block_id == i) for i in range(num_blocks)]
        num_blocks = ceil(num_blocks * max_size / config.block_bytes)


def _search_index(texts: DataFrame, index: ItemIndex) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text_slice in text.iter_text_slices(batches):
            for row, item_ids, containments in broadcast_index.value.search(text_slice):
                doc_ids = pa.repeat(rows["doc_id"][row], len(containments))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "item_id": item_ids,
                        "containment": containments,
                    }
                )

    return texts.mapInArrow(
        search_batches, "doc_id long, item_id long, containment double"
    )


class ItemIndex:
    """Index of shingle sets and size-partitioned MinHashes for one block of benchmark items."""

    def __init__(self, items: pa.Table, config: ContainmentConfig):
        self._rule = config
        self._ids = items["item_id"].combine_chunks()
        self._sets = _compute_shingles(
            RaggedArray.from_binary(items["text"]), config.shingle_words
        ).distinct()
        non_empty = np.flatnonzero(self._sets.sizes)
        window_sizes = np.minimum(
            1 << np.frexp(self._sets.sizes[non_empty])[1] - 1, _MAX_WINDOW_SIZE
        )
        self._partitions = [
            _MinHashPartition(
                self._sets,
                non_empty[window_sizes == window_size],
                window_size,
                config.hashes,
            )
            for window_size in np.unique(window_sizes).tolist()
        ]

    def search(self, texts: RaggedArray) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        """Yield ``(row index, item ids, containments)`` for rows of ``texts`` that contain items."""
        shingles = _compute_shingles(texts, self._rule.shingle_words)
        for partition in self._partitions:
            for row, candidates in partition.candidates(shingles):
                item_sets = self._sets.take(candidates)
                containments = (
                    item_sets.where(np.isin(item_sets.values, shingles.row(row))).sizes
                    / item_sets.sizes
                )
                if (is_match := containments >= self._rule.threshold).any():
                    yield row, self._ids.take(candidates[is_match]), containments[
                        is_match
                    ]


class _MinHashPartition:
    """Inverted index of the MinHashes of items with at least ``window_size`` shingles."""

    def __init__(
        self,
        shingle_sets: RaggedArray,
        item_indices: np.ndarray,
        window_size: int,
        num_hashes: int,
    ):
        self._window = window_size
        self._multipliers = generate_odd_multipliers(num_hashes)
        item_sets = shingle_sets.take(item_indices)
        hashes = item_sets.values.astype(np.uint32)
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes * multiplier, item_sets.bounds[:-1])
                for multiplier in self._multipliers
            ]
        )
        keys = (np.arange(num_hashes)[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        self._holders = RaggedArray(
            item_indices.astype(np.int32)[order % len(item_indices)],
            find_run_offsets(changes(keys[order])),
        )
        self._keys = keys[order][self._holders.bounds[:-1]]
        # Prefilter on the low bits of the MinHashes, which rejects most lookups early.
        self._maybe = np.zeros(16 << len(self._keys).bit_length(), bool)
        self._maybe[minhashes & np.uint32(len(self._maybe) - 1)] = True

    def candidates(self, shingles: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row index, item indices)`` for rows where any window shares a MinHash with an item."""
        window_counts = -(-shingles.sizes // self._window)
        rows = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = (
            shingles.bounds[rows]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * self._window
        )
        hashes = shingles.values.astype(np.uint32)
        batch_size = _SHINGLES_PER_BATCH // self._window
        hits = [np.empty(0, np.int64)]
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            positions = (
                starts[start : start + batch_size] + np.arange(self._window)[:, None]
            )
            window_indices, key_indices = self._agreements(
                hashes[np.minimum(positions, shingles.bounds[batch_rows + 1] - 1)]
            )
            hits.append(np.unique(batch_rows[window_indices] << 32 | key_indices))
        rows, key_indices = np.divmod(np.unique(np.concatenate(hits)), 1 << 32)
        for start, end in pairwise(find_run_offsets(changes(rows)).tolist()):
            yield int(rows[start]), np.unique(
                self._holders.take(key_indices[start:end]).values
            )

    def _agreements(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and key indices of all MinHash collisions, given one window per column."""
        minhashes = np.empty((len(self._multipliers), windows.shape[1]), np.uint32)
        permuted = np.empty_like(windows)
        for multiplier, minhash_row in zip(self._multipliers, minhashes):
            np.minimum.reduce(
                np.multiply(windows, multiplier, out=permuted), out=minhash_row
            )
        prefilter_hits = np.flatnonzero(
            self._maybe.take(minhashes & np.uint32(len(self._maybe) - 1))
        )
        hash_indices, window_indices = np.divmod(prefilter_hits, windows.shape[1])
        keys = hash_indices << 32 | minhashes.ravel()[prefilter_hits]
        key_indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        is_match = self._keys[key_indices] == keys
        return window_indices[is_match], key_indices[is_match]


def _compute_shingles(texts: RaggedArray, shingle_size: int) -> RaggedArray:
    """Compute word shingle hashes, treating ASCII and typographic punctuation as word separators."""
    data = texts.values
    in_word = text.is_in(data, _WORD_BYTES)
    # In UTF-8, U+0080 to U+00BF start with byte C2, and U+2000 to U+207F with E2 followed by 80 or 81.
    symbol_starts = np.flatnonzero(data[:-1] == 0xC2)
    punct_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] >> 1 == 0x40))
    in_word[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    word_hashes = text.span_hashes(texts, text.mask_to_spans(in_word, texts.bounds))
    return text.shingle_hashes(word_hashes, shingle_size)
