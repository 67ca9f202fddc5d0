from __future__ import annotations

import base64
import hashlib
import struct
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from swapmill.llm import byte_bpe, queries
from swapmill.llm.arrays import RaggedArray
from swapmill.llm.tokenizing import BatchEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    counted,
    make_documents_df,
    deterministic_settings,
)

_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,!?'0aSé́Σİ日😀",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
    max_size=12,
)


@cache
def rank_encoder(name: str) -> tiktoken.Encoding:
    lines = Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_batch(encoder: BatchEncoder, texts: list[str]) -> list[list[int]]:
    return (
        encoder.encode(RaggedArray.from_binary(pa.array(texts, pa.string())))
        .to_lists()
        .to_pylist()
    )


@pytest.fixture(scope="module")
def tokenizer() -> byte_bpe.ByteBpe:
    return byte_bpe.load_ranks(resolve_tokenizer_path(queries.BYTE_RANKS_FILE))


@pytest.mark.parametrize(
    "name", [queries.BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_batch_encoder_matches_tiktoken(name):
    encoder = BatchEncoder(byte_bpe.load_ranks(resolve_tokenizer_path(name)).definition)

    @deterministic_settings
    @given(_TEXTS_STRATEGY)
    def check(texts):
        assert encode_batch(encoder, texts) == [
            rank_encoder(name).encode_ordinary(text) for text in texts
        ]

    check()


@pytest.mark.parametrize("splitter", [None, pre_tokenizers.Metaspace()])
def test_batch_encoder_matches_hugging_face_with_any_pre_tokenizer(splitter):
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    reference.pre_tokenizer = splitter or reference.pre_tokenizer
    encoder = BatchEncoder(reference.to_str())

    @deterministic_settings
    @given(_TEXTS_STRATEGY)
    def check(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_batch(encoder, texts) == expected

    check()


def test_edge_case_rows_match_tiktoken_and_round_trip(tokenizer, odd_documents):
    rows = tokenizer.decode(tokenizer.encode(odd_documents)).collect()
    encode = rank_encoder(queries.BYTE_RANKS_FILE).encode_ordinary
    assert Counter(
        (row.doc_id, tuple(row.token_ids), row.decoded_text) for row in rows
    ) == Counter(
        (doc_id, tuple(encode(text or "")), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_offsets_match_hugging_face(spark, tokenizer):
    texts = ["plain words, twice:  plain words", "", "naïve 日本語 \U0001f9ec end\n"]
    reference = Tokenizer.from_str(tokenizer.definition)
    for row in tokenizer.encode(
        make_documents_df(spark, enumerate(texts)).coalesce(1)
    ).collect():
        assert (
            list(zip(row.char_starts, row.char_ends))
            == reference.encode(texts[row.doc_id]).offsets
        )


def test_decode_handles_partial_characters_and_unknown_ids(spark, tokenizer):
    ids = rank_encoder(queries.BYTE_RANKS_FILE).encode_ordinary("a\U0001f9ec")
    id_lists = [ids, ids[:2], ids[2:], None, [ids[0], None, -5, 10**6]]
    decoded = tokenizer.decode(
        spark.createDataFrame(enumerate(id_lists), "n int, token_ids array<int>")
    )
    full, head, tail, missing, unknown = decoded.orderBy("n").collect()
    assert (full.decoded_text, head.decoded_text) == ("a\U0001f9ec", "a�")
    assert head.decoded_bytes + tail.decoded_bytes == full.decoded_bytes
    assert (missing.decoded_text, unknown.decoded_text) == ("", "a���")


def test_invalid_utf8_encodes_as_replacement_character(spark, tokenizer):
    # Synthetic text that is deliberately corrupted.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert tokenizer.decode(tokenizer.encode(invalid_df)).first().decoded_text == "a�b"


def test_empty_input_returns_empty_output(tokenizer, no_documents):
    assert tokenizer.decode(tokenizer.encode(no_documents)).isEmpty()


def test_round_trip_query_returns_token_id_and_text_digests(
    spark, sample_dir, sample_rows
):
    expected = Counter()
    for doc_id, text in sample_rows:
        ids = rank_encoder(queries.BYTE_RANKS_FILE).encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [hashlib.sha256(data).hexdigest() for data in (packed, text.encode())]
        expected[(doc_id, len(ids), *digests)] += 1
    assert counted(queries.byte_pair_round_trip(spark, sample_dir)) == expected
