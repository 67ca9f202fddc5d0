from __future__ import annotations

import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from swapmill.llm import queries, simple8b
from swapmill.llm.arrays import RaggedArray
from swapmill.llm.token_files import TokenFile, read_token_files, write_token_files
from swapmill.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Rows,
    counted,
    make_documents_df,
    random_text,
    deterministic_settings,
)

_RUN_STRATEGY = st.tuples(
    st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
    st.integers(1, 300),
)
_ID_RUNS_STRATEGY = st.lists(
    _RUN_STRATEGY | st.tuples(st.integers(0, 70_000), st.just(1)), max_size=30
)


def reference_token_stream(
    rows: Rows, end_id: int
) -> list[tuple[int, int, int, bytes]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    records, offset = [], 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        records.append(
            (
                doc_id,
                offset,
                len(token_ids),
                struct.pack(f"<{len(token_ids)}I", *token_ids),
            )
        )
        offset += len(token_ids)
    return records


def write(documents_df, output_dir, **options) -> str:
    write_token_files(
        documents_df,
        str(output_dir),
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
        **options,
    )
    return str(output_dir)


@deterministic_settings
@given(_ID_RUNS_STRATEGY, st.integers(1, 600), st.integers(1, 32))
def test_encode_decode_round_trip(runs, block_size, code_bits):
    token_ids = np.array(
        [value for value, count in runs for _ in range(count)], np.uint32
    )
    sections = simple8b.encode_blocks(token_ids, block_size, code_bits)
    assert simple8b.decode_blocks(sections, code_bits).tolist() == token_ids.tolist()


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_packs_into_one_word(selector):
    count = int(simple8b.SELECTOR_COUNTS[selector])
    bit_width = int(simple8b.SELECTOR_BIT_WIDTHS[selector])
    value = 2 ** min(bit_width, 32) - 1
    packed = simple8b.pack(
        RaggedArray(np.full(count, value, np.uint32), np.array([0, count]))
    )
    assert packed.values.tolist() == [
        selector << 60 | sum(value << slot * bit_width for slot in range(count))
    ]


def test_escaping_rare_large_ids_reduces_encoded_size():
    token_ids = np.tile(np.array([5, 9, 3, 7, 11, 2, 6, 900_000], np.uint32), 500)
    escaped_size, unescaped_size = (
        len(simple8b.encode_blocks(token_ids, 512, bits).values) for bits in (4, 32)
    )
    assert escaped_size < unescaped_size / 2


def test_edge_case_rows_round_trip_in_order(spark, odd_documents, tmp_path):
    output_dir = write(
        odd_documents, tmp_path / "with space", end_id=2**32 - 1, block_ids=100
    )
    assert counted(read_token_files(spark, output_dir)) == Counter(
        reference_token_stream(EDGE_CASE_ROWS, 2**32 - 1)
    )


def test_token_file_supports_random_access(spark, tmp_path):
    rows = [(1, random_text(1, 2000))]
    write(make_documents_df(spark, rows), tmp_path / "ids", end_id=1, block_ids=64)
    (path,) = (tmp_path / "ids").glob("*.s8b")
    expected = np.frombuffer(reference_token_stream(rows, 1)[0][3], "<u4")
    token_file = TokenFile(pa.memory_map(str(path)))
    for start, end in [(0, 1), (63, 65), (64, 128), (70, 70), (1000, len(expected))]:
        assert token_file.ids(start, end).tolist() == expected[start:end].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(path.read_bytes()[:-9]))


def test_ignores_files_from_failed_attempts_and_rejects_overwrite(spark, tmp_path):
    documents_df = make_documents_df(spark, [(1, "a"), (2, "b")])
    output_dir = write(documents_df, tmp_path / "ids", end_id=1)
    (tmp_path / "ids" / "part-000000-lost.s8b").write_bytes(b"half a file")
    with pytest.raises(AnalysisException):
        write(documents_df, output_dir, end_id=2)
    assert counted(read_token_files(spark, output_dir)) == Counter(
        reference_token_stream([(1, "a"), (2, "b")], 1)
    )


def test_empty_input_writes_no_token_files(spark, no_documents, tmp_path):
    assert read_token_files(
        spark, write(no_documents, tmp_path / "ids", end_id=1)
    ).isEmpty()


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_rows):
    expected = Counter(
        (*row[:3], zlib.crc32(row[3])) for row in reference_token_stream(sample_rows, 1)
    )
    assert counted(queries.packed_token_ids(spark, sample_dir)) == expected
