from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from swapmill.llm import queries
from swapmill.llm.decontamination import (
    ContainmentConfig,
    find_leaks,
    flag_contaminated,
    drop_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Rows,
    counted,
    make_documents_df,
    mutate_text,
    random_text,
)

# Synthetic benchmark items for these tests.
_EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "One!"),
    (4, " ".join(random_text("long", 60_000).split()[-9:])),
    (6, random_text("tie", 30)),
    (5, random_text("tie", 30)),
    (5, random_text("tie", 30)),
    (None, random_text("nameless", 20)),
    (7, "again and"),
]


def make_benchmark_df(spark, items: Rows):
    return make_documents_df(spark, items, ("item_id", "text"))


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall("[0-9a-zÀ-῿₀-\U0010ffff]+", (text or "").lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_contamination(rows: Rows, items: Rows, threshold: float = 0.5) -> Counter:
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := get_shingles(text))
    ]
    max_containment = {}
    for doc_id, text in rows:
        doc_shingles = get_shingles(text)
        for item_id, item_shingles in shingled_items:
            if (
                containment := len(item_shingles & doc_shingles) / len(item_shingles)
            ) >= threshold:
                max_containment[doc_id, item_id] = max(
                    containment, max_containment.get((doc_id, item_id), 0)
                )
    return Counter(
        (*pair, containment) for pair, containment in max_containment.items()
    )


@pytest.mark.parametrize(
    "rule", [ContainmentConfig(), ContainmentConfig(threshold=0.8, block_bytes=12_000)]
)
def test_finds_verbatim_edited_and_fragmented_items_of_all_sizes(spark, rule):
    items = [
        (size, random_text(("item", size), size, size))
        for size in (5, 6, 8, 13, 21, 40, 90, 200, 700, 1500)
    ]
    texts = []
    for size, item in items:
        words = item.split()
        fragmented = "".join(
            f" {' '.join(words[i : i + 14])} {random_text(i, 30)}"
            for i in range(0, size, 10)
        )
        reformatted = "“" + item.upper().replace(" ", ", ") + "”"
        variants = [item, reformatted, fragmented, " ".join(words[: size // 2 + 2])]
        variants += [
            mutate_text(item, size // words_per_edit, size)
            for words_per_edit in (4, 8, 20)
        ]
        texts += [
            f"{random_text(size, 1500)} {variant} {random_text(-size, 300)}"
            for variant in variants
        ]
    rows = list(enumerate(texts))
    leaks = counted(
        find_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, items), rule
        )
    )
    assert leaks == reference_contamination(rows, items, rule.threshold)
    assert 3 * len(items) < len(leaks) < len(rows)


def test_handles_edge_case_documents_and_items(spark, odd_documents):
    benchmark = make_benchmark_df(spark, _EDGE_CASE_ITEMS)
    leaks = reference_contamination(EDGE_CASE_ROWS, _EDGE_CASE_ITEMS)
    assert counted(find_leaks(odd_documents, benchmark)) == leaks
    flags = counted(flag_contaminated(odd_documents, benchmark))
    assert flags.total() == len(EDGE_CASE_ROWS)
    assert {
        (2**63 - 1, True, 2, 5, 1.0),
        (10, True, 1, 4, 1.0),
        (13, False, 0, None, 0.0),
    } <= set(flags)

    clean_df = drop_contaminated(odd_documents, benchmark)
    contaminated_ids = {doc_id for doc_id, _, _ in leaks}
    assert clean_df.columns == odd_documents.columns
    assert counted(clean_df, "doc_id", "text") == Counter(
        row for row in EDGE_CASE_ROWS if row[0] not in contaminated_ids
    )


def test_empty_tables(spark, odd_documents, no_documents):
    assert flag_contaminated(
        no_documents, make_benchmark_df(spark, _EDGE_CASE_ITEMS)
    ).isEmpty()
    assert drop_contaminated(
        odd_documents, make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    items = list(
        zip(*pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict().values())
    )
    expected = Counter(
        doc_id for doc_id, _, _ in reference_contamination(sample_rows, items)
    )
    flagged = queries.benchmark_leaks(spark, sample_dir).where("contaminated")
    assert (
        expected and {row.doc_id: row.n_items for row in flagged.collect()} == expected
    )
