"""Near-duplicate detection: LSH forest candidates, verified by Jaccard similarity on full shingle sets.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. The forest's leaves give each remaining set its longest-common-prefix neighbours as candidates.
3. A set that falls in many crowded regions belongs to a dense cluster. It is compared with the
   cluster's most central member (the *hub*) and with one block of the other members. This connects
   a cluster of any size in linear time.
4. If a crowded region still contains several components, its blocks are compared pairwise, so that
   no edge is lost by descending a tree.

Comparisons run in bounded-size groups (*cells*), each emitting at most one edge per member rather
than all pairs. Only step 4 can be superlinear: its cost is the number of blocks in a cluster times
the number of blocks of members that resemble the cluster but are not connected to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.llm import lsh_forest, text
from swapmill.llm.arrays import RaggedArray, changes, find_run_offsets
from swapmill.llm.lsh_forest import MIN_SHARED_REGIONS
from swapmill.llm.runtime import (
    deduplicate_texts,
    checkpoint,
    checkpoint_and_count,
    checkpoint_for_join,
    find_duplicate_ids,
)
from swapmill.llm.sieve import split_by_candidate_ids, exclude_doc_ids
from swapmill.operators.graph import connected_components
from swapmill.scratch import broadcast_if_small, prepare_lookup_table

# Maximum number of entries of a cell's set-by-shingle incidence matrix held in memory at once.
_MAX_MATRIX_ENTRIES = 1 << 22

# Below this many sets per block, the shuffle cost outweighs the gain in parallelism.
_MIN_SPLIT_BLOCK_SIZE = 128


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and partitioning settings for near-duplicate detection.

    Two documents are near-duplicates if the Jaccard similarity of their ``shingle_words``-word
    shingle sets is at least ``similarity``. The false negative probability is at most ``miss_chance``
    for a pair exactly at the threshold, and far lower for more similar pairs. The other settings
    bound the cell size and do not affect that guarantee.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6
    leaf_size: int = 16
    block_sets: int = 1024
    block_shingles: int = 1 << 19


def find_near_duplicates(
    documents: DataFrame, search: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    has one shingle, and long texts are never truncated. Shingles are compared by 64-bit hash.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Null or blank texts have no shingles and no edges. Rows with a null id are dropped, and duplicate
    rows count once. Different texts with the same id each get an output row and share their edges.
    """
    texts = deduplicate_texts(documents)
    sketches = checkpoint(
        texts.mapInArrow(
            partial(_compute_sketches, search=search),
            "doc_id long, n_shingles long, digest binary,"
            " labels array<struct<region: long, branch: long>>",
        )
    )
    exact_duplicates = _find_exact_duplicates(sketches)
    unique_sketches = sketches.join(exact_duplicates, ["doc_id", "digest"], "left_anti")
    leaf_assignments = checkpoint(
        lsh_forest.assign_leaves(unique_sketches, search.leaf_size)
    )

    leaf_cells = leaf_assignments.where("leader IS NOT NULL").selectExpr(
        "xxhash64(leader) AS cell", "doc_id"
    )
    clusters, n_members = checkpoint_and_count(
        _find_dense_clusters(leaf_assignments, sketches, search)
    )
    hub_cells = clusters.selectExpr(
        "block AS cell", "explode(array(doc_id, hub)) AS doc_id"
    )
    edges = _verify_candidates(leaf_cells.union(hub_cells), texts, search).union(
        exact_duplicates.select("doc_id", "original")
    )
    components = _find_connected_components(checkpoint(edges))

    if n_members:
        components = _link_cluster_members(clusters, components, texts, search)
    return sketches.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_id = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, search: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``.

    If several rows share the kept id, the one whose text sorts first is retained. Rows with a null
    id are always retained.
    """
    deduplicated = exclude_doc_ids(
        documents, find_near_duplicates(documents, search).where("NOT kept")
    )
    if (duplicate_ids := find_duplicate_ids(documents)) is None:
        return deduplicated
    rows = deduplicated.select(
        "doc_id", F.expr("coalesce(text, '') AS text"), F.struct("*").alias("row")
    )
    first_per_id = (
        rows.join(duplicate_ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.expr("min_by(row, text) AS row"))
    )
    return exclude_doc_ids(deduplicated, duplicate_ids).union(
        first_per_id.select("row.*")
    )


def _compute_shingles(texts: RaggedArray, search: NearDuplicateConfig) -> RaggedArray:
    lowercased = text.lower_ascii(texts)
    word_hashes = text.span_hashes(lowercased, text.word_spans(lowercased))
    return text.shingle_hashes(word_hashes, search.shingle_words).distinct()


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], search: NearDuplicateConfig
) -> Iterator[pa.RecordBatch]:
    n_trees = lsh_forest.compute_num_trees(search.similarity, search.miss_chance)
    for batch, texts in text.iter_text_slices(batches):
        shingle_sets = _compute_shingles(texts, search)
        digests = [
            xxhash.xxh3_128_digest(shingle_sets.row(i)) for i in range(len(batch))
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "digest": pa.array(digests, pa.binary()),
                "labels": lsh_forest.compute_tree_labels(shingle_sets, n_trees),
            }
        )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return each ``doc_id`` whose shingle set equals that of an ``original`` with a smaller id."""
    non_empty = sketches.where("n_shingles > 0").select("doc_id", "digest")
    digest_groups = non_empty.groupBy("digest").agg(
        F.expr("min(doc_id) AS original"), F.expr("count(*) AS n")
    )
    duplicate_digests = prepare_lookup_table(digest_groups.where("n > 1").drop("n"))
    return checkpoint_for_join(
        non_empty.join(duplicate_digests, "digest").where("doc_id > original")
    )


def _find_dense_clusters(
    leaf_assignments: DataFrame, sketches: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Return the documents that might share only crowded ``regions`` with a near-duplicate.

    Each is assigned a ``block`` and a ``hub``: the document in those regions with the greatest total
    tree depth.
    """
    crowded_by_doc = leaf_assignments.where("crowded").groupBy("doc_id")
    shingle_counts = sketches.groupBy("doc_id").agg(
        F.expr("max(n_shingles) AS n_shingles")
    )
    members = checkpoint(
        crowded_by_doc.agg(
            F.expr("collect_set(region) AS regions"), F.expr("sum(depth) AS centrality")
        )
        .where(F.size("regions") >= MIN_SHARED_REGIONS)
        .join(shingle_counts, "doc_id")
    )
    region_members = members.selectExpr(
        "doc_id", "centrality", "explode(regions) AS region"
    )
    region_centres = region_members.groupBy("region").agg(
        F.expr("max(struct(centrality, doc_id)) AS centre")
    )
    hub_candidates = region_members.join(prepare_lookup_table(region_centres), "region")
    hubs = hub_candidates.groupBy("doc_id").agg(F.expr("max(centre).doc_id AS hub"))
    return _assign_blocks(members.join(hubs, "doc_id"), ["hub"], search)


def _assign_blocks(
    members: DataFrame, group_cols: list[str], search: NearDuplicateConfig
) -> DataFrame:
    """Add a ``block`` column that hash-partitions each ``group_cols`` group according to its size.

    To limit skew, a cluster with a large share of all members is split further, until its block
    pairs can occupy the same share of the tasks.
    """
    members, n_members = checkpoint_and_count(members)
    group_size = F.count("*")
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks_for_size = F.sum(
        F.greatest(
            F.col("n_shingles") / search.block_shingles, F.lit(1 / search.block_sets)
        )
    )
    blocks_for_parallelism = F.least(
        F.sqrt(2 * n_partitions * group_size / max(n_members, 1)),
        group_size / _MIN_SPLIT_BLOCK_SIZE,
    )
    n_blocks = F.greatest(
        F.ceil(blocks_for_size), F.floor(blocks_for_parallelism)
    ).alias("n_blocks")
    block_counts = prepare_lookup_table(members.groupBy(*group_cols).agg(n_blocks))
    block_id = F.xxhash64(*group_cols, F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")))
    return (
        members.join(block_counts, group_cols)
        .withColumn("block", block_id)
        .drop("n_blocks")
    )


def _link_cluster_members(
    clusters: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    search: NearDuplicateConfig,
) -> DataFrame:
    """Update ``components`` with edges between cluster members not yet connected or compared."""
    members = checkpoint(
        clusters.join(components, "doc_id", "left")
        .join(components.toDF("hub", "hub_component"), "hub", "left")
        .withColumn("component_id", F.expr("coalesce(component_id, doc_id)"))
        .withColumn("joined_hub", F.expr("component_id = coalesce(hub_component, hub)"))
    )
    region_members = members.selectExpr("*", "explode(regions) AS region")
    is_mixed = F.expr(
        "min(component_id) < max(component_id) AND min(block) < max(block) AS mixed"
    )
    mixed_regions, n_regions = checkpoint_and_count(
        region_members.groupBy("region").agg(is_mixed).where("mixed")
    )
    if not n_regions:
        return components
    candidates = (
        region_members.join(broadcast_if_small(mixed_regions, n_regions), "region")
        .groupBy("doc_id", "n_shingles", "hub", "joined_hub", "component_id")
        .agg(F.expr("collect_list(region) AS regions"))
    )
    blocks = checkpoint(_assign_blocks(candidates, ["hub", "joined_hub"], search))
    edges = _verify_candidates(
        _build_block_pairs(blocks).join(blocks, "block"), texts, search
    )
    component_edges = (
        edges.join(components.toDF("src", "a"), "src", "left")
        .join(components.toDF("dst", "b"), "dst", "left")
        .selectExpr("coalesce(a, src) AS src", "coalesce(b, dst) AS dst")
    )
    new_edges, n_new_edges = checkpoint_and_count(component_edges.where("src <> dst"))
    return (
        _find_connected_components(new_edges.union(components))
        if n_new_edges
        else components
    )


def _build_block_pairs(blocks: DataFrame) -> DataFrame:
    """Assign a ``cell`` to each ``block`` pair that may contain an edge between different components."""
    region_blocks = blocks.selectExpr(
        "explode(regions) AS region",
        "block",
        "IF(joined_hub, component_id, NULL) AS settled",
    ).distinct()
    # Pair components before blocks, so that blocks of the same component are never joined.
    region_components = (
        region_blocks.select("region", "settled").distinct().toDF("region", "rival")
    )
    left_blocks = region_blocks.join(region_components, "region").where(
        "settled IS NULL OR settled < rival"
    )
    right_blocks = region_blocks.toDF("other_region", "other_block", "other_settled")
    return (
        left_blocks.join(
            right_blocks, F.expr("region = other_region AND rival <=> other_settled")
        )
        .where("rival IS NOT NULL OR block <= other_block")
        .groupBy("block", "other_block")
        .count()
        .where(F.col("count") >= MIN_SHARED_REGIONS)
        .selectExpr(
            "xxhash64(block, other_block) AS cell",
            "explode(array_distinct(array(block, other_block))) AS block",
        )
    )


def _verify_candidates(
    cells: DataFrame, texts: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Return (``src``, ``dst``) edges with the same connectivity as the similar pairs in each ``cell``.

    Shingle sets are larger than their texts, so they are recomputed for the candidates and shuffled
    only once.
    """
    threshold = Fraction(search.similarity).limit_denominator(10**6)

    def add_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_slice in text.iter_text_slices(batches):
            yield batch.drop_columns("text").append_column(
                "shingles", _compute_shingles(text_slice, search).to_binary()
            )

    def build_edges(cell: pa.Table) -> pa.Table:
        doc_ids = cell["doc_id"].to_numpy()
        adjacency = _build_adjacency_matrix(
            RaggedArray.from_binary(cell["shingles"], np.uint64), threshold
        )
        root_ids = doc_ids[_label_local_components(adjacency)]
        return pa.table(
            {"src": doc_ids[doc_ids != root_ids], "dst": root_ids[doc_ids != root_ids]}
        )

    memberships, n_memberships = checkpoint_and_count(
        cells.select("cell", "doc_id").distinct()
    )
    cells_by_doc = broadcast_if_small(
        memberships.groupBy("doc_id").agg(F.collect_list("cell").alias("cells")),
        n_memberships,
    )
    prefiltered_texts, _ = split_by_candidate_ids(texts, memberships, n_memberships)
    candidates = prefiltered_texts.join(cells_by_doc, "doc_id")
    shingle_sets = candidates.mapInArrow(
        add_shingles, "doc_id long, cells array<long>, shingles binary"
    )
    cell_shingles = shingle_sets.selectExpr(
        "explode(cells) AS cell", "doc_id", "shingles"
    )
    return cell_shingles.groupBy("cell").applyInArrow(build_edges, "src long, dst long")


def _build_adjacency_matrix(
    shingle_sets: RaggedArray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the set pairs whose exact Jaccard similarity is at least ``threshold``."""
    sizes = shingle_sets.sizes
    order = np.argsort(shingle_sets.values)
    inverted_index = RaggedArray(
        shingle_sets.rows[order], find_run_offsets(changes(shingle_sets.values[order]))
    )
    shared_shingles = np.flatnonzero(inverted_index.sizes > 1)
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int32)
    chunk_size = max(1, _MAX_MATRIX_ENTRIES // len(sizes))
    for start in range(0, len(shared_shingles), chunk_size):
        postings = inverted_index.take(shared_shingles[start : start + chunk_size])
        incidence = np.zeros((len(sizes), len(postings.bounds) - 1), np.float32)
        incidence[postings.values, postings.rows] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    scaled_overlap = intersection_sizes * np.int64(
        threshold.numerator + threshold.denominator
    )
    scaled_overlap -= threshold.numerator * sizes
    return scaled_overlap >= threshold.numerator * sizes[:, None]


def _label_local_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a small in-memory graph with the smallest node index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in ``edges`` with the smallest id in its component as ``component_id``."""
    nodes = checkpoint(connected_components(edges))
    min_ids = prepare_lookup_table(
        nodes.groupBy("component").agg(F.expr("min(node) AS component_id"))
    )
    return checkpoint_for_join(
        nodes.join(min_ids, "component").selectExpr("node AS doc_id", "component_id")
    )
