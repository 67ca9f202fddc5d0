"""LSH forest represented as sorted MinHash labels (Bawa, Condie and Ganesan, 2005).

Each tree assigns a set a label of ``FULL_DEPTH`` MinHash digits. Sorting makes labels with a common
prefix adjacent, so a subtree is a contiguous range of rows. A *region* is a subtree at
``ROOT_DEPTH``. Each region is split only as deep as needed for its leaves to contain a few sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from swapmill.llm.arrays import (
    RaggedArray,
    mix64,
    generate_odd_multipliers,
    find_run_offsets,
    fill_with_run_min,
)

ROOT_DEPTH = 4
FULL_DEPTH = 2 * ROOT_DEPTH

# The number of trees is chosen so that a similar pair shares at least this many regions.
MIN_SHARED_REGIONS = 4

_DIGIT_BITS = 13
_MAX_TREES = 1 << (63 - ROOT_DEPTH * _DIGIT_BITS)


def compute_num_trees(similarity: float, max_miss_prob: float) -> int:
    """Return the minimum tree count that misses a pair at ``similarity`` with at most ``max_miss_prob``."""
    collision_prob = similarity**ROOT_DEPTH
    for num_trees in range(MIN_SHARED_REGIONS, _MAX_TREES):
        miss_probs = (
            comb(num_trees, n)
            * collision_prob**n
            * (1 - collision_prob) ** (num_trees - n)
            for n in range(MIN_SHARED_REGIONS)
        )
        if sum(miss_probs) <= max_miss_prob:
            return num_trees
    raise ValueError(
        f"a similarity of {similarity} is too low to search for with MinHash"
    )


def compute_tree_labels(sets: RaggedArray, num_trees: int) -> pa.Array:
    """Compute one label per tree for each set. Empty sets get no labels.

    A label's ``region`` packs the tree index and the leading digits; ``branch`` packs the remaining digits.
    """
    non_empty = sets.sizes > 0
    starts = sets.bounds[:-1][non_empty]
    elements = sets.values.astype(np.uint32)
    minhashes = np.empty((num_trees * FULL_DEPTH, len(starts)), np.uint32)
    permuted = np.empty_like(elements)
    for multiplier, minhash_row in zip(
        generate_odd_multipliers(len(minhashes)), minhashes
    ):
        np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts, out=minhash_row
        )
    digits = (mix64(minhashes.T) >> np.uint64(64 - _DIGIT_BITS)).astype(np.int64)
    place_values = 1 << _DIGIT_BITS * np.arange(ROOT_DEPTH)[::-1]
    packed_halves = digits.reshape(len(starts), num_trees, 2, ROOT_DEPTH) @ place_values
    regions = packed_halves[..., 0] | np.arange(num_trees) << ROOT_DEPTH * _DIGIT_BITS
    labels = pa.StructArray.from_arrays(
        [regions.ravel(), packed_halves[..., 1].ravel()], ["region", "branch"]
    )
    return RaggedArray(
        labels, np.insert(np.cumsum(non_empty), 0, 0) * num_trees
    ).to_lists()


def assign_leaves(labelled_docs: DataFrame, leaf_size: int) -> DataFrame:
    """Sort the ``labels`` of all documents and assign each ``doc_id`` to its leaves.

    Returns a row for each tree in which a set shares its region. ``depth`` is the length of its
    shortest prefix shared by at most ``leaf_size`` sets. ``leader`` is the smallest id in that leaf,
    or null if the leaf is a singleton or no such prefix exists. ``crowded`` indicates that the leaf
    may not cover the whole region. Range partitioning spreads even a skewed region over many tasks.
    """
    entries = labelled_docs.selectExpr("doc_id", "inline(labels)")
    return entries.orderBy("region", "branch", "doc_id").mapInArrow(
        partial(_assign_leaves_in_batches, leaf_size=leaf_size),
        "doc_id long, region long, depth long, leader long, crowded boolean",
    )


def _assign_leaves_in_batches(
    batches: Iterable[pa.RecordBatch], leaf_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, regions, branches = (
            batch[name].to_numpy() for name in ("doc_id", "region", "branch")
        )
        prefix_lengths = _compute_common_prefix_lengths(regions, branches)
        depths = np.full(len(ids), FULL_DEPTH + 1)
        leaders = ids.copy()
        is_singleton = np.ones(len(ids), bool)
        for depth in range(ROOT_DEPTH, FULL_DEPTH + 1):
            subtree_offsets = find_run_offsets(prefix_lengths < depth)
            sizes = np.repeat(np.diff(subtree_offsets), np.diff(subtree_offsets))
            reached_leaf = (depths > depth) & (sizes <= leaf_size)
            depths[reached_leaf] = depth
            leaders[reached_leaf] = fill_with_run_min(ids, subtree_offsets)[
                reached_leaf
            ]
            is_singleton[reached_leaf] = sizes[reached_leaf] == 1
        # The first and last regions of a batch may continue in an adjacent batch.
        is_crowded = (
            (depths > ROOT_DEPTH) | (regions == regions[0]) | (regions == regions[-1])
        )
        columns = {
            "doc_id": ids,
            "region": regions,
            "depth": depths,
            "leader": pa.array(leaders, mask=is_singleton),
            "crowded": is_crowded,
        }
        yield pa.record_batch(columns).filter(is_crowded | ~is_singleton)


def _compute_common_prefix_lengths(
    regions: np.ndarray, branches: np.ndarray
) -> np.ndarray:
    """Return how many leading digits each label shares with the previous one, or 0 at a region boundary."""
    diff_bits = branches[1:] ^ branches[:-1]
    branch_prefix_lengths = sum(
        (diff_bits >> _DIGIT_BITS * n_dropped) == 0 for n_dropped in range(ROOT_DEPTH)
    )
    return np.insert(
        np.where(regions[1:] == regions[:-1], ROOT_DEPTH + branch_prefix_lengths, 0),
        0,
        0,
    )
