"""Byte-level BPE over Arrow batches: encode to token ids with character offsets, and decode to bytes."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from swapmill.llm import text
from swapmill.llm.arrays import RaggedArray, sizes_to_offsets
from swapmill.llm.runtime import prepare_session, select_texts
from swapmill.llm.tokenizing import BATCH_BYTES, encoder_for, replace_invalid_utf8

# Vocabularies represent bytes as printable characters. Printable bytes map to themselves, and the
# rest map to consecutive code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 0x100 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Output columns that ``encode`` supports in addition to ``doc_id``, and their Spark types.
OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "char_starts": "array<int>",
    "char_ends": "array<int>",
    "packed_ids": "binary",
    "decoded_bytes": "binary",
}

_REPLACEMENT_CHAR_BYTES = "\ufffd".encode()


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer, serialized in the JSON format of the ``tokenizers`` library.

    The definition is loaded on the driver and broadcast, so executors need no copy of the file. It
    is a few megabytes regardless of corpus size.
    """

    definition: str = field(repr=False)

    def encode(
        self,
        documents_df: DataFrame,
        output_cols: Sequence[str] = ("token_ids", "char_starts", "char_ends"),
    ) -> DataFrame:
        """Tokenize each row, returning ``doc_id`` and ``output_cols``, which Spark cannot prune from a UDF.

        Character offsets for ``token_ids`` are zero-based, end-exclusive and counted in code points. If
        a character is split across tokens, each of them spans the whole character. ``packed_ids`` holds
        the ids as little-endian unsigned 32-bit integers. ``decoded_bytes`` matches the output of
        ``decode`` but avoids serializing the ids to a second Python UDF.

        Special tokens are neither added nor recognized. Null or empty text gives empty outputs, and long
        text is not truncated. Duplicate rows and rows with a null id are encoded like any other.
        """
        texts_df = replace_invalid_utf8(select_texts(documents_df))
        definition_bc = documents_df.sparkSession.sparkContext.broadcast(
            self.definition
        )

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = encoder_for(definition_bc.value)
            token_bytes = _build_token_bytes(definition_bc.value)
            for batch, texts in text.iter_text_slices(batches, BATCH_BYTES):
                ids = encoder.encode(texts)
                columns = {
                    name: _build_output_column(name, texts, ids, token_bytes)
                    for name in output_cols
                }
                yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)

        schema = ", ".join(
            ["doc_id long", *(f"{name} {OUTPUT_TYPES[name]}" for name in output_cols)]
        )
        return texts_df.mapInArrow(encode_batches, schema)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids``, adding or replacing the ``decoded_bytes`` and ``decoded_text`` columns.

        Tokens are concatenated as bytes, so a character split across tokens is restored. If the list
        starts or ends mid-character, the bytes keep the partial character and the text shows U+FFFD.
        A null list is treated as empty, and a null or unknown id decodes as U+FFFD.
        """
        definition_bc = prepare_session(encoded_df.sparkSession).sparkContext.broadcast(
            self.definition
        )

        @F.arrow_udf("binary")
        def decode_tokens(id_lists: pa.Array) -> pa.Array:
            return _decode_ids(
                _to_ragged_ids(id_lists), _build_token_bytes(definition_bc.value)
            )

        decoded_df = encoded_df.withColumn(
            "decoded_bytes", decode_tokens(F.col("token_ids").cast("array<int>"))
        )
        return decoded_df.withColumn(
            "decoded_text", F.expr("make_valid_utf8(string(decoded_bytes))")
        )


@lru_cache(maxsize=4)
def load_ranks(path: str) -> ByteBpe:
    """Build a tokenizer from a rank file with one Base64-encoded token and its id per line.

    It pre-tokenizes with the standard byte-level regex and applies merges like a rank-based encoder.
    """
    entries = (
        line.partition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
    splits = (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    merges = [
        (_bytes_to_unicode(parts[0]), _bytes_to_unicode(parts[1]))
        for parts in splits
        if len(parts) == 2
    ]
    vocabulary = {_bytes_to_unicode(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    return ByteBpe(tokenizer.to_str())


def _bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHARACTER)


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the pair whose final merge forms ``token``, or the remaining parts if there is no such pair."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = (left + right for left, right in pairwise(parts))
        candidates = [(ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@lru_cache(maxsize=1)
def _build_token_bytes(definition: str) -> pa.Array:
    """Build a lookup table from token id to bytes, ending with a fallback entry for out-of-vocabulary ids."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    token_bytes = [_REPLACEMENT_CHAR_BYTES] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
    return pa.array(token_bytes, pa.large_binary())


def _to_ragged_ids(id_lists: pa.Array) -> RaggedArray:
    sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    return RaggedArray(
        pc.list_flatten(id_lists).fill_null(-1).to_numpy().view("<u4"),
        sizes_to_offsets(sizes),
    )


def _build_output_column(
    name: str, texts: RaggedArray, ids: RaggedArray, token_bytes: pa.Array
) -> pa.Array:
    if name == "packed_ids":
        return RaggedArray(ids.values.astype("<u4", copy=False), ids.bounds).to_binary()
    if name == "decoded_bytes":
        return _decode_ids(ids, token_bytes)
    values = (
        ids.values
        if name == "token_ids"
        else _compute_char_offsets(texts, ids, token_bytes, name == "char_ends")
    )
    return RaggedArray(values.astype(np.int32), ids.bounds).to_lists()


def _decode_ids(ids: RaggedArray, token_bytes: pa.Array) -> pa.Array:
    decoded = RaggedArray.from_binary(
        token_bytes.take(np.minimum(ids.values, len(token_bytes) - 1))
    )
    return RaggedArray(decoded.values, decoded.bounds[ids.bounds]).to_binary()


def _compute_char_offsets(
    texts: RaggedArray, ids: RaggedArray, token_bytes: pa.Array, return_ends: bool
) -> np.ndarray:
    """Compute start or end character offsets from token byte lengths, since tokens cover the text exactly."""
    cumulative_chars = np.zeros(len(texts.values) + 1, np.int32)
    np.cumsum(texts.values & 0xC0 != 0x80, out=cumulative_chars[1:])
    byte_offsets = sizes_to_offsets(
        RaggedArray.from_binary(token_bytes).sizes[ids.values]
    )
    batch_offsets = (
        cumulative_chars[byte_offsets[1:]]
        if return_ends
        else cumulative_chars[byte_offsets[:-1] + 1] - 1
    )
    return batch_offsets - np.repeat(cumulative_chars[texts.bounds[:-1]], ids.sizes)
