"""An r-index (Gagie, Navarro and Prezza, 2018) over a few thousand strings, with matching statistics.

The Burrows-Wheeler transform (BWT) of repetitive text has few runs. The index stores each run's start,
its LF mapping, and a suffix array sample at its end. The full suffix array is discarded.
"""

import numpy as np

from tallyhall.llm.arrays import (
    run_start_mask,
    sliding_uint64_view,
    sizes_to_offsets,
    concat_ranges,
    find_roots,
)
from tallyhall.llm.wavelet import BitPlane, pack_bits

# Two ranks and a position must fit into one 64-bit sort key.
_BITS = 21

# UTF-8 never uses the highest byte values, so bytes can be shifted up to reserve two sentinels that sort first.
_TERMINATOR, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on the suffixes still tied. The bytes must end in a unique zero."""
    if len(symbols) >= 2**_BITS:
        raise ValueError(f"one index holds fewer than {2**_BITS} bytes")
    tied = np.arange(len(symbols))
    rows = np.arange(len(symbols))
    prefix_len = 5
    suffix_array = np.empty_like(tied)
    ranks = np.empty_like(tied)
    keys = (
        sliding_uint64_view(np.pad(symbols, (0, 7))).byteswap() >> 8 * (8 - prefix_len)
    ).view(np.int64)
    while len(tied):
        keys <<= _BITS
        keys |= tied
        keys.sort()
        tied = keys & (2**_BITS - 1)
        is_group_start = run_start_mask(keys >> _BITS)
        groups = np.maximum.accumulate(rows * is_group_start)
        suffix_array[rows], ranks[tied] = tied, groups
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied, rows = tied[unresolved], rows[unresolved]
        keys = groups[unresolved] << _BITS | ranks[tied + prefix_len]
        prefix_len *= 2
    return suffix_array


class RunLengthIndex:
    """An index of UTF-8 strings. Positions are offsets into their concatenation, with a separator after each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.starts = offsets[:-1] + np.arange(len(offsets) - 1)
        self._lengths = np.diff(offsets)
        self._text = np.append(
            np.insert(data + _FIRST_BYTE, offsets[1:], _SEPARATOR),
            np.uint8(_TERMINATOR),
        )
        suffix_array = build_suffix_array(self._text)
        bwt = self._text[suffix_array - 1]

        is_run_start = run_start_mask(bwt)
        self._run_marks = BitPlane(pack_bits(is_run_start), len(is_run_start))
        self._run_starts = np.flatnonzero(is_run_start)
        run_ends = np.append(self._run_starts[1:], len(bwt))
        by_symbol = np.argsort(bwt[self._run_starts], kind="stable")
        self._mapped_starts, self._sample_above = np.empty((2, len(run_ends)), np.int64)
        self._mapped_starts[by_symbol] = sizes_to_offsets(
            (run_ends - self._run_starts)[by_symbol]
        )[:-1]
        self._sample_above[by_symbol] = np.roll(
            suffix_array[run_ends - 1][by_symbol], 1
        )
        # The terminator and the separators sort first. Each string is read backwards from its separator.
        self._entries = suffix_array[: len(self._lengths) + 1].copy()

    @property
    def runs(self) -> int:
        """The number of BWT runs. The index size scales with it."""
        return len(self._run_starts)

    def matching_statistics(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's lexicographic predecessor position and common prefix length, capped at `max_length`.

        All strings are streamed backwards through the index in lockstep. Within a run, a match extends by
        one byte. At a run's first row it restarts from the sampled end of the symbol's previous run, and
        bytes are compared only there, as in Rossi et al. (2022). Matches never cross string boundaries.
        """
        predecessors = np.zeros(len(self._text), np.int64)
        is_restart = np.ones(len(self._text), bool)
        lengths = self._lengths[
            np.searchsorted(self.starts, self._entries[1:], "right") - 1
        ]
        rows = 1 + np.argsort(-lengths)
        position = self._entries[rows]
        predecessor = self._entries[rows - 1]
        for num_active in len(lengths) - np.bincount(lengths).cumsum()[:-1]:
            rows = rows[:num_active]
            position = position[:num_active] - 1
            run = self._run_marks.rank(rows + 1) - 1
            run_offset = rows - self._run_starts[run]
            predecessor = (
                np.where(run_offset, predecessor[:num_active], self._sample_above[run])
                - 1
            )
            predecessors[position], is_restart[position] = predecessor, run_offset == 0
            rows = self._mapped_starts[run] + run_offset
        predecessors[predecessors < 0] += len(self._text)

        restarts = np.flatnonzero(is_restart)
        match_ends = restarts + self._agreement(
            restarts, predecessors[restarts], max_length
        )
        string_ends = np.append(
            (self.starts + self._lengths).repeat(self._lengths + 1), len(self._text) - 1
        )
        match_ends = np.minimum(
            match_ends.repeat(np.diff(restarts, prepend=-1)), string_ends
        )
        return predecessors, np.minimum(
            match_ends - np.arange(len(self._text)), max_length
        )

    def classify_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks over the start positions of `width`-byte windows: repeats and first occurrences.

        Identical windows are adjacent in suffix order, so their full-width matches link them into one group.
        """
        predecessors, lengths = self.matching_statistics(width)
        positions = np.arange(len(predecessors))
        matched = np.flatnonzero(lengths == width)
        roots = find_roots(np.where(lengths == width, predecessors, positions))
        earliest = positions.copy()
        np.minimum.at(earliest, roots[matched], matched)
        is_repeat = earliest[roots] < positions
        is_window = np.zeros(len(predecessors), bool)
        is_window[
            concat_ranges(self.starts, np.maximum(self._lengths - width + 1, 0))
        ] = True
        return is_repeat, is_window & ~is_repeat

    def _agreement(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return each position pair's common prefix length, comparing 8-byte words until `max_length` is covered."""
        words = sliding_uint64_view(np.pad(self._text, (0, max_length + 8)))
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        for offset in range(0, max_length, 8):
            difference = words[left[active] + offset] ^ words[right[active] + offset]
            lengths[active] += np.bitwise_count(~difference & (difference - 1)) >> 3
            active = active[difference == 0]
        return lengths
