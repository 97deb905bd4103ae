"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence stored as bit planes, searchable without decoding."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from tallyhall.llm.arrays import sizes_to_offsets

_WORD_DTYPE = np.dtype("<u8")
_LOW_BIT_MASKS = np.array([2**bits - 1 for bits in range(64)], _WORD_DTYPE)
_CACHE_BLOCK_BITS = 2**16


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padding by at least one bit so that rank is defined at the end position."""
    return np.frombuffer(
        np.packbits(bits, bitorder="little")
        .tobytes()
        .ljust(8 * (len(bits) // 64 + 1), b"\0"),
        _WORD_DTYPE,
    )


class BitPlane:
    """A bit vector packed into 64-bit words, with a cumulative popcount per word for rank and select."""

    def __init__(self, words: np.ndarray, length: int) -> None:
        self._words = words
        self._ones_before = sizes_to_offsets(np.bitwise_count(words))
        self.zeros = length - int(self._ones_before[-1])

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(_WORD_DTYPE) & 1
        ).astype(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map the first value with the given bit at or after each position to its position in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    def ascend(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Map positions in the next plane back to this one using select. All values must have `bit` in this plane."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._ones_before)) - self._ones_before
        )
        ranks = positions - self.zeros * bit
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._words[word_indices] if bit else ~self._words[word_indices]
        ranks = ranks - prefix_counts[word_indices]
        result = 64 * word_indices
        for width in (32, 16, 8, 4, 2, 1):
            low_popcount = np.bitwise_count(words & (2**width - 1))
            in_high_half = ranks >= low_popcount
            ranks = ranks - in_high_half * low_popcount
            result = result + in_high_half * width
            words = np.where(in_high_half, words >> width, words)
        return result


def _stable_partition_steps(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield CPU-cache-sized steps of a stable partition, zeros first: `codes[block][indices]` maps to `next_codes[dest]`."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _CACHE_BLOCK_BITS):
        block = slice(start, start + _CACHE_BLOCK_BITS)
        for bit, indices in enumerate(
            (np.flatnonzero(~bits[block]), np.flatnonzero(bits[block]))
        ):
            yield block, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of `length` tokens, encoded as `alphabet` indices and stored in `planes`, most significant bit first.

    The alphabet lists the distinct tokens by descending frequency. This minimizes the number of planes
    and keeps the high-order planes sparse, so they compress well.
    """

    length: int
    alphabet: np.ndarray
    planes: bytes

    @classmethod
    def of(cls, tokens: np.ndarray) -> Self:
        unique_tokens, counts = np.unique(tokens, return_counts=True)
        alphabet = unique_tokens[np.argsort(-counts, kind="stable")]
        code_by_token = np.zeros(
            int(unique_tokens.max(initial=0)) + 1, np.min_scalar_type(len(alphabet))
        )
        code_by_token[alphabet] = np.arange(len(alphabet))
        codes, planes = code_by_token[tokens], []
        next_codes = np.empty_like(codes)
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = codes & (1 << shift) != 0
            planes.append(pack_bits(bits).tobytes())
            for block, indices, dest in _stable_partition_steps(bits):
                next_codes[dest] = codes[block].take(indices)
            codes, next_codes = next_codes, codes
        return cls(len(tokens), alphabet, b"".join(planes))

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's partition. Much faster than `access` at every position."""
        codes, prev_codes = np.zeros(
            (2, self.length), np.min_scalar_type(len(self.alphabet))
        )
        for shift, words in enumerate(self._words[::-1]):
            bits = np.unpackbits(
                words.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            codes[self.length - np.count_nonzero(bits) :] |= 1 << shift
            for block, indices, dest in _stable_partition_steps(bits):
                prev_codes[block][indices] = codes[dest]
            codes, prev_codes = prev_codes, codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._ranked:
            bits = plane.bits_at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def count(self, token: int) -> int:
        """Return the number of occurrences of a token."""
        start, end = self._bottom_range(token)
        return int(end - start)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        positions = np.arange(*self._bottom_range(token))
        for plane, bit in reversed(self._path(token)):
            positions = plane.ascend(positions, bit)
        return positions

    def _bottom_range(self, token: int) -> np.ndarray:
        path = self._path(token)
        bounds = np.array([0, self.length if path else 0])
        for plane, bit in path:
            bounds = plane.descend(bounds, bit)
        return bounds

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return the token's (plane, bit) pair at each level, or an empty list if the token does not occur."""
        last_level = len(self._ranked) - 1
        codes = np.flatnonzero(self.alphabet == token).tolist()
        return [
            (plane, code >> (last_level - level) & 1)
            for code in codes
            for level, plane in enumerate(self._ranked)
        ]

    @cached_property
    def _words(self) -> np.ndarray:
        return np.frombuffer(self.planes, _WORD_DTYPE).reshape(
            -1, self.length // 64 + 1
        )

    @cached_property
    def _ranked(self) -> list[BitPlane]:
        return [BitPlane(words, self.length) for words in self._words]
