"""Batch tokenization with the ``tokenizers`` library, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swapmill.llm import text
from swapmill.llm.arrays import RaggedArray, sizes_to_offsets, iter_row_batches

# Bytes of text encoded per batch. Larger batches mean fewer scans of the piece cache.
BATCH_BYTES = 5 << 20

# A worker clears its piece cache once it exceeds this size.
_CACHE_BYTES = 48 << 20

# The library is fastest with roughly this many bytes of text per call.
_BYTES_PER_CALL = 1 << 11

_BYTE_LEVEL, _BY_WORDS = "byte level", "by words"

# Pre-tokenizer pattern of word-level BPE files. It drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_TRAILING_PUNCTUATION = b".,;:!?"
_LETTER_CLASS = text.byte_class(string.ascii_letters.encode())
_PUNCTUATION_CLASS = text.byte_class(_TRAILING_PUNCTUATION)
# All non-ASCII whitespace starts with one of the four UTF-8 lead bytes excluded here.
_VISIBLE_LEAD_BYTE_CLASS = text.byte_class(
    {*range(0x21, 0x7F), *range(0xC2, 0xF5)} - {0xC2, 0xE1, 0xE2, 0xE3}
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def replace_invalid_utf8(df: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 in ``text`` with U+FFFD, since the tokenizer cannot accept it."""
    return df.withColumn("text", F.make_valid_utf8("text"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> BatchEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return BatchEncoder(definition)


class BatchEncoder:
    """Caching encoder whose output matches tokenizing each full text without special tokens.

    Texts are split into pieces at offsets where the tokenizer is guaranteed to split too, and only
    uncached pieces are tokenized. If the split mode is not recognized, each text is a single piece.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splitting = _detect_split_mode(json.loads(definition))
        self._forget()

    def encode(self, texts: RaggedArray) -> RaggedArray:
        if (
            self._pieces.nbytes + self._ids.values.nbytes + self._ids.bounds.nbytes
            > _CACHE_BYTES
        ):
            self._forget()
        split_offsets = (
            _find_safe_split_offsets(texts)
            if self._splitting
            else np.unique(texts.bounds)
        )
        pieces = (
            RaggedArray(texts.values, split_offsets).to_binary().dictionary_encode()
        )
        cache_indices = self._places_of(pieces.dictionary)
        ids = self._ids.take(cache_indices).take(pieces.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(split_offsets, texts.bounds)]
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids = RaggedArray(np.empty(0, np.uint32), np.zeros(1, np.int64))

    def _places_of(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any that are missing."""
        input_indices = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(distinct_pieces.take(misses))
        return cache_indices

    def _learn(self, pieces: pa.Array) -> None:
        words = pieces.cast(pa.string()).to_pylist()
        encode = (
            self._encode_in_one_text
            if self._splitting == _BY_WORDS
            else self._encode_apart
        )
        ids, sizes = [self._ids.values], [self._ids.sizes]
        for start, end in iter_row_batches(
            RaggedArray.from_binary(pieces).bounds, _BYTES_PER_CALL
        ):
            encoded = encode(words[start:end])
            ids.append(encoded.values)
            sizes.append(encoded.sizes)
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = RaggedArray(
            np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))
        )

    def _encode_apart(self, words: list[str]) -> RaggedArray:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return RaggedArray(np.array(encoded.ids, np.uint32), bounds)

    def _encode_in_one_text(self, words: list[str]) -> RaggedArray:
        """Encode the pieces as one string delimited by "0", twice as fast as ``_encode_apart``.

        This works because the word pattern makes every digit its own token.
        """
        inputs = ["0".join(words) + "0", "0"]
        encoded, delimiter = self._tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.uint32)
        zero_indices = np.flatnonzero(ids == delimiter.ids[0])
        expected = np.cumsum([w.count("0") + 1 for w in words])
        if len(zero_indices) != expected[-1]:
            return self._encode_apart(words)
        delimiter_indices = zero_indices[expected - 1]
        return RaggedArray(
            np.delete(ids, delimiter_indices),
            np.append(0, delimiter_indices - np.arange(len(words))),
        )


def _find_safe_split_offsets(texts: RaggedArray) -> np.ndarray:
    """Return byte offsets that no match or lookaround of either supported split pattern crosses.

    Splits fall before the last whitespace byte preceding a visible character, also after it unless
    it is a space (which belongs to the next word), and between a letter and trailing punctuation.
    """
    data = texts.values
    is_gap_end = text.is_whitespace(data[:-1]) & text.is_in(
        data[1:], _VISIBLE_LEAD_BYTE_CLASS
    )
    is_gap_end[texts.bounds[(texts.bounds > 0) & (texts.bounds < len(data))] - 1] = (
        False
    )
    precedes_punctuation = text.is_in(data[:-1], _LETTER_CLASS) & text.is_in(
        data[1:], _PUNCTUATION_CLASS
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[: len(is_gap_end)] = is_gap_end
    split_mask[1:-1] |= precedes_punctuation | is_gap_end & (data[:-1] != ord(" "))
    split_mask[texts.bounds] = True
    return np.flatnonzero(split_mask)


def _detect_split_mode(config: dict) -> str | None:
    """Return the split mode, or None if ``_find_safe_split_offsets`` could change the token ids."""
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step = (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
    byte_level = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    word_level = {
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    added_chars = "".join(token["content"] for token in config.get("added_tokens", []))
    strips_whitespace = any(
        token["lstrip"] or token["rstrip"] for token in config.get("added_tokens", [])
    )
    if strips_whitespace or set(added_chars.encode()) & set(
        text.WHITESPACE + _TRAILING_PUNCTUATION
    ):
        return None
    if first_step | byte_level == first_step and not normalizers:
        return _BYTE_LEVEL
    if first_step | word_level == first_step and all(
        step in _WORD_LEVEL_NORMALIZERS for step in normalizers
    ):
        return _BY_WORDS
    return None
