"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words").

The top four bits of a word select how many values its other 60 bits hold. Ids are encoded in
word-aligned blocks, so decoding can start at any block. A block has two sections:

- *codes*, one per id: the id plus 1, or the escape code 0 if that needs more than ``code_bits`` bits;
- *escapes*, one per escape code: the id's offset from the smallest id that must be escaped.

Escaping prevents a rare, large id from forcing a wide bit width on the frequent ids around it.
"""

from __future__ import annotations

import numpy as np

from swapmill.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = np.uint64(60)


def encode_blocks(ids: np.ndarray, block_size: int, code_bits: int) -> RaggedArray:
    """Encode unsigned 32-bit ids into words, with two rows per block: its codes, then its escapes."""
    block_offsets = np.append(np.arange(0, len(ids), block_size), len(ids))
    escape_threshold = np.uint32((1 << code_bits) - 1)
    is_escaped = ids >= escape_threshold
    codes = pack(RaggedArray((ids + np.uint32(1)) * ~is_escaped, block_offsets))
    escapes = pack(RaggedArray(ids - escape_threshold, block_offsets).where(is_escaped))
    section_offsets = sizes_to_offsets(
        np.column_stack([codes.sizes, escapes.sizes]).ravel()
    )
    words = np.empty(section_offsets[-1], np.uint64)
    words[concat_ranges(section_offsets[:-1:2], codes.sizes)] = codes.values
    words[concat_ranges(section_offsets[1::2], escapes.sizes)] = escapes.values
    return RaggedArray(words, section_offsets)


def decode_blocks(sections: RaggedArray, code_bits: int) -> np.ndarray:
    """Decode the ids from any sequence of complete blocks produced by ``encode_blocks``."""
    is_escape_word = sections.rows % 2 == 1
    codes = unpack(sections.values[~is_escape_word])
    ids = codes - np.uint32(1)
    ids[np.flatnonzero(codes == 0)] = unpack(sections.values[is_escape_word]) + (
        (1 << code_bits) - 1
    )
    return ids


def pack(rows: RaggedArray) -> RaggedArray:
    """Greedily pack each row of unsigned 32-bit values into 64-bit words. Rows never share a word."""
    selectors = _densest_selectors(rows)
    is_word_start = np.zeros(len(selectors), bool)
    positions = rows.bounds[:-1]
    ends = rows.bounds[1:]
    # Each word's start depends on the previous word, so advance all rows in lockstep, one word at a time.
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        is_word_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
    word_starts = np.flatnonzero(is_word_start)
    selectors = selectors[word_starts]
    words = np.empty(len(word_starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        width = int(SELECTOR_BIT_WIDTHS[selector])
        packed = np.full(len(word_indices), np.uint64(selector) << _PAYLOAD_BITS)
        for slot in range(SELECTOR_COUNTS[selector] if width else 0):
            packed |= rows.values[slot:][starts].astype(np.uint64) << np.uint64(
                slot * width
            )
        words[word_indices] = packed
    return RaggedArray(words, np.searchsorted(word_starts, rows.bounds))


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack the values in ``words``, vectorized over all words with the same selector."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = sizes_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.zeros(offsets[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        packed = words[word_indices]
        starts = offsets[word_indices]
        width = int(SELECTOR_BIT_WIDTHS[selector])
        for slot in range(SELECTOR_COUNTS[selector] if width else 0):
            values[slot:][starts] = packed >> np.uint64(slot * width) & np.uint64(
                (1 << width) - 1
            )
    return values


def _densest_selectors(rows: RaggedArray) -> np.ndarray:
    """For each position, return the selector that packs the most values without crossing a row boundary."""
    widths = np.frexp(rows.values)[1].astype(np.uint8)
    # Treat the first value of each row as too wide to pack, so that no word crosses a row boundary.
    lookahead_widths = np.append(widths, np.zeros(SELECTOR_COUNTS[0], np.uint8))
    lookahead_widths[rows.bounds] = 64
    selectors = np.full(len(widths), len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        for offset in range(SELECTOR_COUNTS[selector + 1], SELECTOR_COUNTS[selector]):
            np.maximum(
                widths, lookahead_widths[offset : offset + len(widths)], out=widths
            )
        fits = widths <= int(SELECTOR_BIT_WIDTHS[selector])
        if not fits.any():
            break
        selectors -= fits
    return selectors
