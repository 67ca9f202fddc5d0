"""Tests for the fallback plans used when a corpus's lookup tables are too large to broadcast."""

from __future__ import annotations

from collections import Counter

import pytest

from swapmill import scratch
from swapmill.llm import sieve
from swapmill.llm.line_chunks import remove_repeated_chunks, deduplicate_chunks
from swapmill.llm.near_duplicates import drop_near_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, counted, make_documents_df
from tests.llm.test_line_chunks import reference_chunk_dedup
from tests.llm.test_near_duplicates import reference_duplicate_groups


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch, set_conf):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize(
    ("max_pages", "most_strangers"), [(sieve.MAX_PAGES, 1000), (1, 7000)]
)
def test_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_pages, most_strangers
):
    monkeypatch.setattr(sieve, "MAX_PAGES", max_pages)
    documents_df = spark.range(50_000).selectExpr(
        "int(id) AS doc_id", "'theirs' AS page", "1 AS MARKS"
    )
    ids_df = spark.range(0, 50_000, 10).toDF("doc_id")
    candidates, non_candidates = map(
        counted, sieve.split_by_candidate_ids(documents_df, ids_df, 5000)
    )
    assert candidates + non_candidates == counted(documents_df)
    assert all(doc_id % 10 for doc_id, _, _ in non_candidates)
    assert candidates.total() <= 5000 + most_strangers


def test_all_documents_are_join_candidates_when_ids_exceed_filter_bits(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_PAGES", 1)
    documents_df = spark.range(50_000).toDF("doc_id")
    candidates_df, non_candidates_df = sieve.split_by_candidate_ids(
        documents_df, documents_df.where("doc_id > 9"), 49_990
    )
    assert (candidates_df.count(), non_candidates_df.count()) == (50_000, 0)


@pytest.mark.parametrize("ids", [[], [7, 7, -(2**63), 99], [None, 8]])
def test_excludes_only_listed_ids(spark, odd_documents, ids):
    filtered_df = sieve.exclude_doc_ids(
        odd_documents, make_documents_df(spark, [(doc_id, "") for doc_id in ids])
    )
    assert filtered_df.dtypes == odd_documents.dtypes
    assert counted(filtered_df, "doc_id", "text") == Counter(
        row for row in EDGE_CASE_ROWS if row[0] not in ids
    )


def test_line_dedup_matches_brute_force_without_broadcast_lookups(spark, odd_documents):
    assert counted(remove_repeated_chunks(odd_documents)) == reference_chunk_dedup(
        spark, EDGE_CASE_ROWS
    )
    deduplicated_df = deduplicate_chunks(odd_documents)
    assert (
        deduplicated_df.dtypes == odd_documents.dtypes
        and deduplicated_df.count() == len(EDGE_CASE_ROWS) - 2
    )


def test_near_dedup_matches_brute_force_without_broadcast_lookups(odd_documents):
    expected = Counter(
        {
            (doc_id,)
            for doc_id, _, _, is_kept in reference_duplicate_groups(EDGE_CASE_ROWS, 80)
            if is_kept
        }
    )
    assert counted(drop_near_duplicates(odd_documents), "doc_id") == expected + Counter(
        {(None,): 2}
    )
