"""Run-length BWT index (r-index) over one task's texts (Gagie, Navarro and Prezza, 2018).

The Burrows-Wheeler transform (BWT) lists the byte preceding each suffix, in sorted suffix order. For
repetitive texts it consists of few runs of equal bytes. The index stores those runs and samples the
suffix array only at the first and last row of each run.
"""

from __future__ import annotations

import numpy as np

from swapmill.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    changes,
    sliding_uint64_view,
    find_run_offsets,
    fill_with_run_min,
)

# Two ranks and a position are packed into one 64-bit sort key, which caps the symbols
# (bytes plus one terminator per text) in an index.
MAX_SYMBOLS = 1 << 21

_TERMINATOR = 0


class RunIndex:
    """An r-index over multiple texts. A *row* is an index into their combined suffix array."""

    def __init__(self, texts: RaggedArray):
        self._texts = texts
        symbols = np.insert(
            texts.values.astype(np.uint16) + 1, texts.bounds[1:], _TERMINATOR
        )
        if len(symbols) >= MAX_SYMBOLS:
            raise ValueError(f"an index holds fewer than {MAX_SYMBOLS} symbols")
        terminated_sizes = texts.sizes + 1
        suffix_lengths = np.repeat(
            sizes_to_offsets(terminated_sizes)[1:] - 1, terminated_sizes
        ) - np.arange(len(symbols))
        suffix_array = _build_suffix_array(symbols, suffix_lengths)
        bwt = symbols[suffix_array - 1]
        is_run_start = changes(bwt)
        run_offsets = find_run_offsets(is_run_start)

        self.run_starts = run_offsets[:-1]
        self.run_symbols = bwt[run_offsets[:-1]]
        self.first_samples = suffix_array[run_offsets[:-1]]
        self.last_samples = suffix_array[run_offsets[1:] - 1]
        self._by_symbol = np.argsort(self.run_symbols, kind="stable")
        # The LF mapping (one step back in the text) shifts all rows of a run by the same offset.
        self._shifts = np.empty_like(self.run_starts)
        self._shifts[self._by_symbol] = sizes_to_offsets(
            np.diff(run_offsets)[self._by_symbol]
        )[:-1]
        self._shifts -= self.run_starts
        padded_bits = np.append(is_run_start, np.zeros(-len(is_run_start) % 64, bool))
        self._run_bits = np.packbits(padded_bits, bitorder="little").view("<u8")
        self._runs_before = sizes_to_offsets(np.bitwise_count(self._run_bits))
        self._packed = sliding_uint64_view(symbols.astype(np.uint8))
        self._left = suffix_lengths

    def matching_statistics(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each byte's suffix row and its longest common prefix (LCP) with the previous row.

        LCP lengths are capped at ``max_length``. All texts are streamed backwards through the index
        in lockstep. Within a run, each step extends the match by one byte. At the start of a run,
        the match is recomputed from the last suffix array sample of the previous run of that byte
        (Boucher et al., "PHONI", 2021).
        """
        sizes = self._texts.sizes
        run_start_matches = self._resumed_matches(max_length)
        suffix_rows, match_lengths = np.empty((2, len(self._texts.values)), np.int64)
        # The first rows are the text terminators. Sort longest first so the active texts form a prefix.
        rows = np.argsort(-sizes)
        ends = self._texts.bounds[1:][rows]
        lengths = np.zeros(len(rows), np.int64)
        active_counts = np.searchsorted(-sizes[rows], -np.arange(sizes.max(initial=0)))
        for step, num_active in enumerate(active_counts.tolist(), start=1):
            rows = rows[:num_active]
            runs = self._runs_of(rows)
            lengths = np.where(
                rows == self.run_starts[runs],
                run_start_matches[runs],
                lengths[:num_active] + 1,
            )
            rows = rows + self._shifts[runs]
            positions = ends[:num_active] - step
            suffix_rows[positions], match_lengths[positions] = rows, lengths
        return suffix_rows, np.minimum(match_lengths, max_length)

    def earliest_owners(self, doc_ids: np.ndarray, length: int) -> np.ndarray:
        """For each position, return the smallest id of a text containing the ``length`` bytes starting there."""
        rows, match_lengths = self.matching_statistics(length)
        row_doc_ids = np.zeros(len(self._left), doc_ids.dtype)
        row_doc_ids[rows] = np.repeat(doc_ids, self._texts.sizes)
        is_new_substring = np.ones(len(self._left), bool)
        is_new_substring[rows] = match_lengths < length
        return fill_with_run_min(row_doc_ids, find_run_offsets(is_new_substring))[rows]

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        prefix_bits = self._run_bits[word_indices] << (~rows & 63).view(np.uint64)
        return self._runs_before[word_indices] + np.bitwise_count(prefix_bits) - 1

    def _resumed_matches(self, max_length: int) -> np.ndarray:
        """Return the match length after an LF step from each run's first row, or 0 for a byte's first run."""
        prev_runs = self._by_symbol[:-1]
        next_runs = self._by_symbol[1:]
        lcp = self._common_lengths(
            self.last_samples[prev_runs], self.first_samples[next_runs], max_length
        )
        match_lengths = np.zeros_like(self.run_starts)
        match_lengths[next_runs] = (lcp + 1) * (
            self.run_symbols[prev_runs] == self.run_symbols[next_runs]
        )
        return match_lengths

    def _common_lengths(
        self, starts_a: np.ndarray, starts_b: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, capped at ``max_length`` and at the end of either text."""
        lengths = np.zeros(len(starts_a), np.int64)
        active = np.arange(len(starts_a))
        limits = np.minimum(
            np.minimum(self._left[starts_a], self._left[starts_b]), max_length
        )
        for offset in range(0, max_length, 8):
            diff_bits = (
                self._packed[starts_a[active] + offset]
                ^ self._packed[starts_b[active] + offset]
            )
            lengths[active] = (
                np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
            )
            lengths[active] += offset
            active = active[(diff_bits == 0) & (limits[active] > offset + 8)]
        return np.minimum(lengths, limits)


def _build_suffix_array(symbols: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, ordering identical suffixes by position.

    ``suffix_lengths`` is the distance from each position to its terminator.
    """
    position_bits = len(symbols).bit_length()
    in_alphabet = np.bincount(symbols) > 0
    symbol_bits = int(in_alphabet.sum()).bit_length() or 1
    prefix_length = (63 - position_bits) // symbol_bits
    codes = np.append(
        (np.cumsum(in_alphabet) - 1)[symbols], np.zeros(prefix_length, np.int64)
    )
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= codes[offset : offset + len(symbols)]
    overrun_bits = np.maximum(prefix_length - suffix_lengths, 0) * symbol_bits
    keys = keys >> overrun_bits << overrun_bits

    suffix_array = np.empty_like(keys)
    ranks = np.empty(len(keys), np.int32)
    rows = positions = np.arange(len(keys))
    last_symbol_mask = (1 << symbol_bits) - 1
    while len(rows):
        keys <<= position_bits
        keys |= positions
        keys.sort()
        positions = keys & (1 << position_bits) - 1
        keys >>= position_bits
        is_group_start = changes(keys)
        if last_symbol_mask:
            is_group_start |= keys & last_symbol_mask == 0
            last_symbol_mask = 0
        suffix_array[rows] = positions
        ranks[positions] = keys = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, positions = rows[tied], positions[tied]
        keys = keys[tied] << position_bits | ranks[prefix_length:][positions]
        prefix_length *= 2
    return suffix_array
