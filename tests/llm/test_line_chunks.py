from __future__ import annotations

from collections import Counter

import pytest

from swapmill.llm import queries
from swapmill.llm.line_chunks import (
    ChunkingConfig,
    find_chunks,
    remove_repeated_chunks,
    deduplicate_chunks,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Rows,
    counted,
    make_documents_df,
    random_text,
)


def reference_chunk_dedup(spark, rows: Rows) -> Counter:
    """Deduplicate chunks by brute force, keeping the first occurrence of each chunk's text."""
    documents_df = make_documents_df(spark, rows)
    text_by_hash = dict(documents_df.selectExpr("xxhash64(text)", "text").collect())
    lines_by_hash = {
        text_hash: text.split("\n") for text_hash, text in text_by_hash.items() if text
    }
    seen, duplicate_chunks = set(), {}
    for doc_id, text_hash, first_line, n_lines, _ in sorted(
        set(find_chunks(documents_df).collect())
    ):
        content = tuple(lines_by_hash[text_hash][first_line : first_line + n_lines])
        if content in seen:
            duplicate_chunks.setdefault((doc_id, text_by_hash[text_hash]), []).append(
                range(first_line, first_line + n_lines)
            )
        seen.add(content)
    results = Counter()
    for doc_id, text in rows:
        chunks = duplicate_chunks.get((doc_id, text), [])
        removed_lines = {i for chunk in chunks for i in chunk}
        cleaned_text = text and "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed_lines
        )
        results[doc_id, cleaned_text, len(chunks), len(removed_lines)] += 1
    return results


@pytest.mark.parametrize("fingerprint_bits", [64, 3])
def test_removes_only_byte_identical_chunks_from_edge_case_rows(
    spark, odd_documents, fingerprint_bits
):
    actual = counted(
        remove_repeated_chunks(
            odd_documents, ChunkingConfig(fingerprint_bits=fingerprint_bits)
        )
    )
    assert actual == reference_chunk_dedup(spark, EDGE_CASE_ROWS)
    text_by_id = {doc_id: text for doc_id, text, _, _ in actual}
    assert (text_by_id[-(2**63)], text_by_id[2**63 - 1], text_by_id[1]) == (
        random_text("tie", 150),
        "",
        None,
    )


def test_removes_duplicate_block_at_any_offset_and_keeps_unique_lines(spark):
    block = random_text("block", 60 * 12)
    unique_lines = {
        offset: [random_text((offset, line), 5) for line in range(offset + 3)]
        for offset in range(12)
    }
    rows = [
        (offset, "\n".join([*lines[3:], block, *lines[:3]]))
        for offset, lines in unique_lines.items()
    ]
    for row in remove_repeated_chunks(make_documents_df(spark, rows)).collect():
        assert set(unique_lines[row.doc_id]) <= set(row.text.split("\n"))
        assert row.n_removed_lines == 60 if row.doc_id else row.text == rows[0][1]


def test_removes_short_duplicate_blocks_entirely_but_keeps_single_lines(spark):
    def build_text(doc_id: int, *body: str) -> str:
        head = random_text((doc_id, "head"), 12 * (1 + doc_id % 3))
        tail = random_text((doc_id, "tail"), 9)
        return "\n".join([head, *body, tail])

    block_sizes = {10 * size + copy: size for size in range(1, 9) for copy in range(3)}
    rows = [
        (doc_id, build_text(doc_id, random_text(size, 12 * size)))
        for doc_id, size in block_sizes.items()
    ]
    rows += rows[::4]
    duplicate_ids = {
        doc_id for doc_id, size in block_sizes.items() if doc_id % 10 and size > 1
    }
    expected = [
        (doc_id, build_text(doc_id) if doc_id in duplicate_ids else text)
        for doc_id, text in rows
    ]
    assert counted(
        remove_repeated_chunks(make_documents_df(spark, rows)), "doc_id", "text"
    ) == Counter(expected)


def test_chunk_boundaries_realign_at_any_excerpt_offset(spark):
    lines = random_text("book", 200 * 12).split("\n")
    rows = [
        (0, "\n".join(lines)),
        *((start, "\n".join(lines[start:][:100])) for start in range(1, 100, 7)),
    ]
    cleaned_df = remove_repeated_chunks(make_documents_df(spark, rows))
    removed_counts = {row.doc_id: row.n_removed_lines for row in cleaned_df.collect()}
    assert removed_counts.pop(0) == 0 and min(removed_counts.values()) >= 80


def test_duplicate_text_is_split_into_contiguous_multiline_chunks(spark):
    duplicates_df = make_documents_df(
        spark, [(1, random_text(1, 6000)), (2, random_text(1, 6000))]
    )
    chunks = sorted(counted(find_chunks(duplicates_df), "first_line", "n_lines"))
    assert [start for start, _ in chunks] + [500] == [0] + [
        start + n_lines for start, n_lines in chunks
    ]
    assert min(n_lines for _, n_lines in chunks) == 2 and 100 < len(chunks) < 150


def test_drops_only_emptied_documents_and_preserves_columns(odd_documents):
    deduplicated_df = deduplicate_chunks(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    dropped_rows = counted(odd_documents, "doc_id", "chunks") - counted(
        deduplicated_df, "doc_id", "chunks"
    )
    assert set(dropped_rows) == {(2**63 - 1, "theirs"), (9, "theirs")}


def test_empty_input_returns_empty_result(no_documents):
    assert remove_repeated_chunks(no_documents).isEmpty()


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    actual = counted(queries.texts_without_repeated_lines(spark, sample_dir))
    assert actual == reference_chunk_dedup(spark, sample_rows)
    assert {line for row in actual for line in row[1].split("\n")} >= {
        line for _, text in sample_rows for line in text.split("\n")
    }
