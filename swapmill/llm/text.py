"""Vectorized word, line and shingle extraction over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from swapmill.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_offsets,
    sliding_uint64_view,
    mix64,
    iter_row_batches,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"

# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_PACKED_SPAN_BYTES = 24


class Spans(NamedTuple):
    """Byte ranges within a batch. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield slices of whole rows with about ``slice_bytes`` bytes of ``text``, each paired with those bytes."""
    for batch in batches:
        data, offsets = RaggedArray.from_binary(batch["text"])
        for start, end in iter_row_batches(offsets, slice_bytes):
            slice_offsets = offsets[start : end + 1]
            yield batch.slice(start, end - start), RaggedArray(
                data[slice_offsets[0] : slice_offsets[-1]],
                slice_offsets - slice_offsets[0],
            )


def byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a lookup table for ``is_in`` that matches the given byte values."""
    members = set(byte_values)
    return bytes(value in members for value in range(256))


def is_in(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), bool)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return RaggedArray(
        texts.values + is_upper.view(np.uint8) * np.uint8(32), texts.bounds
    )


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of true values in ``mask``, split at text boundaries."""
    prev_set = np.insert(mask, 0, False)
    current_set = np.append(mask, False)
    is_boundary = prev_set != current_set
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & current_set)
    return Spans(
        starts, np.flatnonzero(is_boundary & prev_set), np.searchsorted(starts, offsets)
    )


def word_spans(texts: RaggedArray) -> Spans:
    """Return the spans of words delimited by ASCII whitespace."""
    return mask_to_spans(~is_whitespace(texts.values), texts.bounds)


def line_spans(texts: RaggedArray) -> Spans:
    """Return the spans of lines delimited by line feeds. An empty text has one empty line."""
    newlines = np.flatnonzero(texts.values == ord("\n"))
    newline_offsets = np.searchsorted(newlines, texts.bounds)
    starts = np.insert(newlines + 1, newline_offsets[:-1], texts.bounds[:-1])
    ends = np.insert(newlines, newline_offsets[1:], texts.bounds[1:])
    return Spans(starts, ends, newline_offsets + np.arange(len(texts.bounds)))


def has_word(lines: Spans, words: Spans) -> np.ndarray:
    return np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )


def span_hashes(texts: RaggedArray, spans: Spans) -> RaggedArray:
    """Return a 64-bit hash of each span's bytes that is stable across batches."""
    starts = spans.starts
    lengths = spans.ends - spans.starts
    packed = sliding_uint64_view(texts.values)
    first_chunk = packed[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(
        mix64(first_chunk)
        + (lengths.astype(np.uint64) + np.uint64(1)) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_PACKED_SPAN_BYTES, 8):
        remaining = lengths[long_spans] - offset
        chunk = (
            packed[starts[long_spans] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_spans] = mix64(hashes[long_spans] ^ chunk)
        long_spans = long_spans[remaining > 8]
    data = memoryview(texts.values)
    long_ranges = zip(starts[long_spans].tolist(), spans.ends[long_spans].tolist())
    hashes[long_spans] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in long_ranges),
        np.uint64,
    )
    return RaggedArray(hashes, spans.bounds)


def shingle_hashes(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Return a hash for each shingle of ``width`` consecutive words, in order.

    A text with fewer than ``width`` words yields one hash, and a text with no words yields none.
    """
    word_counts = word_hashes.sizes
    padded_starts = word_hashes.bounds[:-1] + np.arange(len(word_counts)) * width
    length = len(word_hashes.values) + len(word_counts) * width
    padded = np.zeros(length + width, np.uint64)
    padded[concat_ranges(padded_starts, word_counts)] = word_hashes.values
    rolling_hashes = padded[:length].copy()
    for offset in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[offset : offset + length]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return RaggedArray(
        mix64(rolling_hashes[concat_ranges(padded_starts, shingle_counts)]),
        sizes_to_offsets(shingle_counts),
    )
