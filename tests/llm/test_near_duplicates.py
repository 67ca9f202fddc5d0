from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from swapmill.llm import lsh_forest, queries
from swapmill.llm.arrays import RaggedArray, mix64
from swapmill.llm.near_duplicates import (
    NearDuplicateConfig,
    find_near_duplicates,
    drop_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Rows,
    counted,
    make_documents_df,
    mutate_text,
    random_text,
    split_words,
)


def get_shingles(text: str | None) -> set[str]:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        " ".join(words[i : i + 5])
        for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_duplicate_groups(rows: Rows, threshold_pct: int) -> Counter:
    shingle_sets = [
        (doc_id, get_shingles(text)) for doc_id, text in set(rows) if doc_id is not None
    ]
    parents = {doc_id: doc_id for doc_id, _ in shingle_sets}

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                min_root, max_root = sorted((find_root(id_a), find_root(id_b)))
                parents[max_root] = min_root
    return Counter(
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingles in shingle_sets
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(
    spark, odd_documents
):
    words = random_text("edge", 104).split()
    chain_words = random_text("chain", 600).split()
    extra_rows = [
        (100, " ".join(words)),
        (101, " ".join(words[:89])),
        (102, " ".join(words[16:])),
    ]
    extra_rows += [
        (300 - step, " ".join(chain_words[10 * step : 10 * step + 200]))
        for step in range(40)
    ]
    documents_df = odd_documents.unionByName(
        make_documents_df(spark, extra_rows), allowMissingColumns=True
    )
    actual = counted(
        find_near_duplicates(documents_df, NearDuplicateConfig(similarity=0.85))
    )
    assert actual == reference_duplicate_groups(EDGE_CASE_ROWS + extra_rows, 85)
    assert {(101, 85, 100, False), (102, 84, 102, True), (300, 196, 261, False)} <= set(
        actual
    )


def test_finds_all_matches_in_cluster_exceeding_leaf_and_block_sizes(spark):
    base_text = random_text("family", 150)
    texts = [mutate_text(base_text, i % 7, i) for i in range(240)]
    # These are similar to the whole cluster, but each matches only one outlying member.
    texts += [mutate_text(text, 2, "again") for text in texts[6::7]]
    texts += [base_text] * 60 + [random_text(i, 40) for i in range(30)]
    rows = list(enumerate(texts))
    config = NearDuplicateConfig(similarity=0.85, leaf_size=2, block_sets=12)
    assert counted(
        find_near_duplicates(make_documents_df(spark, rows), config)
    ) == reference_duplicate_groups(rows, 85)


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    assert counted(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == reference_duplicate_groups(sample_rows, 85)


def test_keeps_one_row_per_group_and_preserves_columns(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    expected = Counter(
        {
            (doc_id, "theirs")
            for doc_id, _, _, is_kept in reference_duplicate_groups(EDGE_CASE_ROWS, 80)
            if is_kept
        }
    )
    assert deduplicated_df.columns == odd_documents.columns
    assert counted(deduplicated_df, "doc_id", "kept") == expected + Counter(
        {(None, "theirs"): 2}
    )


def test_empty_input_returns_no_groups(no_documents):
    assert find_near_duplicates(no_documents).isEmpty()


def test_region_collision_rate_follows_jaccard_similarity():
    shingle_hashes = mix64(
        np.concatenate([np.arange(0, 900), np.arange(100, 1000)]) + 1
    )
    labels_a, labels_b = lsh_forest.compute_tree_labels(
        RaggedArray(shingle_hashes, np.array([0, 900, 1800])), 2000
    ).to_pylist()
    collision_rate = np.mean(
        [a["region"] == b["region"] for a, b in zip(labels_a, labels_b)]
    )
    assert collision_rate == pytest.approx(0.8**lsh_forest.ROOT_DEPTH, abs=0.04)


def test_splits_only_regions_exceeding_leaf_size(spark):
    first_digit = 1 << 39
    labels = [(0, 0), (1, 0), (1, first_digit), (2, 0), (2, 1), (2, first_digit)]
    labels += [(3, 5), (3, 5), (3, 5), (4, 0)]
    labels_df = spark.createDataFrame(
        [(doc_id, [label]) for doc_id, label in enumerate(labels)],
        "doc_id long, labels array<struct<region: long, branch: long>>",
    )
    leaves_df = lsh_forest.assign_leaves(labels_df, leaf_size=2).where(
        "region IN (1, 2, 3)"
    )
    assert sorted(counted(leaves_df, "doc_id", "depth", "leader", "crowded")) == [
        (1, 4, 1, False),
        (2, 4, 1, False),
        (3, 5, 3, True),
        (4, 5, 3, True),
        (5, 5, None, True),
        *[(doc_id, 9, None, True) for doc_id in (6, 7, 8)],
    ]
