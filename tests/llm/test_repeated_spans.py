from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from swapmill.llm import queries
from swapmill.llm.arrays import RaggedArray
from swapmill.llm.repeated_spans import remove_repeats
from swapmill.llm.run_index import RunIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Rows,
    counted,
    make_documents_df,
    mutate_text,
    random_text,
    deterministic_settings,
)

_BYTES_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes)


def reference_span_removal(rows: Rows, length: int) -> Counter:
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for i in range(len(data) - length + 1):
            first_doc_by_ngram.setdefault(data[i : i + length], doc_id)
    results = Counter()
    for doc_id, data in encoded_rows:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if doc_id is not None and first_doc_by_ngram[data[i : i + length]] < doc_id:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        results[
            doc_id,
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        ] += 1
    return results


def removed(documents_df, **options) -> Counter:
    rows = remove_repeats(documents_df, **options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@deterministic_settings
@given(st.lists(_BYTES_STRATEGY, min_size=1), st.integers(1, 20))
def test_matching_statistics_match_naive_suffix_sort(texts, max_length):
    ranks, lengths = RunIndex(
        RaggedArray.from_binary(pa.array(texts))
    ).matching_statistics(max_length)
    suffixes = [
        (text[start:], text_index)
        for text_index, text in enumerate(texts)
        for start in range(len(text))
    ]
    sorted_suffixes = sorted(
        suffixes + [(b"", text_index) for text_index in range(len(texts))]
    )
    assert [sorted_suffixes[rank] for rank in ranks] == suffixes
    lcp_lengths = [
        len(
            os.path.commonprefix(
                [sorted_suffixes[rank][0], sorted_suffixes[rank - 1][0]]
            )
        )
        for rank in ranks
    ]
    assert lengths.tolist() == [min(length, max_length) for length in lcp_lengths]


def test_duplicate_texts_add_no_runs_to_index():
    single_index, repeated_index = (
        RunIndex(RaggedArray.from_binary(pa.array([random_text(1, 60)] * count)))
        for count in (1, 200)
    )
    assert (
        len(repeated_index.run_starts)
        == len(repeated_index.last_samples)
        == len(single_index.run_starts)
    )
    first_doc_ids = repeated_index.earliest_owners(np.arange(200)[::-1], 50).reshape(
        200, -1
    )
    assert (first_doc_ids[:, :-49] == 0).all() and (first_doc_ids[0, -49:] == 199).all()


def test_edge_case_rows_match_brute_force(odd_documents):
    assert removed(odd_documents) == reference_span_removal(EDGE_CASE_ROWS, 50)


def test_matches_respect_min_length_and_document_boundaries(spark):
    text = random_text("exact", 60).replace("é", "e")
    rows = enumerate(
        [text[:120], text[120:], f"<{text[:49]}>", f"<{text[60:110]}>", text[90:150]], 1
    )
    spans_by_id = {
        doc_id: spans for doc_id, _, spans, _ in removed(make_documents_df(spark, rows))
    }
    assert spans_by_id == {1: (), 2: (), 3: (), 4: ((1, 51),), 5: ()}


@pytest.mark.parametrize("length", [8, 50])
def test_buckets_exceeding_index_size_match_brute_force(spark, length):
    rng = random.Random(0)
    passage = random_text("everywhere", 40)
    texts = [
        f"{random_text(i % 50, 3)} {mutate_text(passage, 2, i % 90)}"
        for i in range(300)
    ]
    texts += ["".join(rng.choices(["ab" * 9, "a" * 13, "é"], k=30)) for _ in range(60)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    actual = removed(make_documents_df(spark, rows), min_bytes=length, index_bytes=1500)
    assert actual == reference_span_removal(rows, length)


def test_empty_input_returns_empty_result(no_documents):
    assert remove_repeats(no_documents).isEmpty()


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_span_removal(
            sample_rows, 50
        )
    )
    assert counted(queries.repeated_passages(spark, sample_dir)) == expected
