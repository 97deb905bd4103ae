"""Approximate search for benchmark items in texts, using word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step
emits the current word, and a coin flip determined by the step and the word decides whether to advance.
Two walks that diverge at an edit soon resynchronize, so a small edit distance gives a small Hamming
distance. Bit sampling then hashes a few coordinates of each band of the embedding.

Every band uses the same coin flips, so its walk depends only on its start position. One band-length walk
from each word therefore covers the bands of all windows of a text, for every item length. These walks
are vectorized, and each is pruned as soon as its samples so far match no item.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tallyhall.llm.arrays import (
    distinct,
    sizes_to_offsets,
    parent_row_indices,
    concat_ranges,
    mix_hash64,
    slice_by_size,
)
from tallyhall.llm.words import (
    Words,
    lookup_word_indices,
    split_alphanumeric_words,
    split_unspaced_scripts,
)

_UNKNOWN = 0
_BAND_STEPS = 12
_SAMPLES = 4
_MAX_REPETITIONS = 256
_RECALL_TRIALS = 8000
_WINDOW_WORDS_PER_BATCH = 2**20


class _BitmapFilter:
    """An approximate membership filter for hash keys, with few false positives and no false negatives."""

    def __init__(self, keys: np.ndarray) -> None:
        index_bits = min((32 * len(keys) + 1).bit_length(), 22)
        self._shift = np.uint64(64 - index_bits)
        self._is_set = np.zeros(2**index_bits, bool)
        self._is_set[keys >> self._shift] = True

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return self._is_set.take((keys >> self._shift).view(np.int64))


def _extend_hashes(keys: np.ndarray | int, symbols: np.ndarray) -> np.ndarray:
    return mix_hash64(keys + symbols.view(np.uint64))


class _Buckets(NamedTuple):
    """Sorted hash `keys` of the bands that end at a given sample, with their `items` and word offsets (`places`).

    `sieve` is a membership filter over all bands that reach this sample, including those that continue.
    """

    sieve: _BitmapFilter
    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class _Repetition:
    """One random embedding: a coin flip per word and step, the sampled steps and the items' hashed bands."""

    coins: np.ndarray
    sampled: list[int]
    buckets: list[_Buckets]

    @classmethod
    def draw(
        cls,
        symbols: np.ndarray,
        offsets: np.ndarray,
        symbol_count: int,
        rng: np.random.Generator,
    ) -> Self:
        coins = rng.integers(
            1, 2**_BAND_STEPS, symbol_count, np.uint16
        )  # Exclude 0: the walk would never advance.
        # Spread the samples across the band, since adjacent steps often emit the same word.
        spacing = _BAND_STEPS // (_SAMPLES - 1)
        sampled_steps = [
            0,
            *(
                spacing * np.arange(1, _SAMPLES) - rng.integers(0, 2, _SAMPLES - 1)
            ).tolist(),
        ]
        items, positions = _embed(symbols, offsets, coins, sampled_steps)

        in_bounds = positions < offsets[items + 1]
        words_seen = 1 + ((np.diff(positions, axis=0) > 0) & in_bounds[1:]).sum(axis=0)
        is_selective = words_seen >= np.minimum(np.diff(offsets)[items], _SAMPLES - 1)
        sample_counts = in_bounds.sum(axis=0) * is_selective
        keys = 0
        buckets = []
        for sample in range(_SAMPLES):
            keys = _extend_hashes(keys, symbols.take(positions[sample], mode="clip"))
            ending = np.flatnonzero(sample_counts == sample + 1)
            ending = ending[np.argsort(keys[ending])]
            item_positions = positions[0, ending] - offsets[items[ending]]
            buckets.append(
                _Buckets(
                    _BitmapFilter(keys[sample_counts > sample]),
                    keys[ending],
                    items[ending],
                    item_positions,
                )
            )
        return cls(coins, sampled_steps, buckets)

    def collisions(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (items, item positions, text positions) for matching band hashes. The text must end in padding."""
        coins = self.coins.take(symbols)
        may_start_band = self.buckets[0].sieve.may_hold(
            _extend_hashes(0, np.arange(len(self.coins)))
        )
        starts = np.flatnonzero(may_start_band.take(symbols))
        positions, keys, steps_taken = starts.copy(), 0, 0
        for sampled_step, buckets in zip(self.sampled, self.buckets):
            for step in range(steps_taken, sampled_step):
                positions += coins.take(positions) >> step & 1
            keys = _extend_hashes(keys, symbols.take(positions))
            steps_taken = sampled_step
            if sampled_step:
                active = np.flatnonzero(buckets.sieve.may_hold(keys))
                starts = starts[active]
                positions = positions[active]
                keys = keys[active]
            if len(buckets.keys):
                bucket_starts = buckets.keys.searchsorted(keys)
                bucket_sizes = buckets.keys.searchsorted(keys, "right") - bucket_starts
                hits = concat_ranges(bucket_starts, bucket_sizes)
                yield buckets.items[hits], buckets.places[hits], starts.repeat(
                    bucket_sizes
                )


def _embed(
    symbols: np.ndarray,
    offsets: np.ndarray,
    coins: np.ndarray,
    sampled_steps: list[int],
) -> tuple[np.ndarray, ...]:
    """Run the CGK walk over every item. Return each band's item and the positions, indexed by sample and band."""
    items = np.arange(len(offsets) - 1)
    positions = offsets[:-1]
    bands = []
    while len(items):
        path = [positions]
        for step in range(_BAND_STEPS):
            path.append(
                path[-1] + (coins[symbols.take(path[-1], mode="clip")] >> step & 1)
            )
        bands.append((items, np.array(path)[sampled_steps]))
        unfinished = path[-1] < offsets[items + 1]
        items = items[unfinished]
        positions = path[-1][unfinished]
    return tuple(np.concatenate(parts, axis=-1) for parts in zip(*bands))


def _padded(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with unknown words so that no band spans two texts. Return the new symbols and offsets."""
    padded = np.insert(symbols, offsets[1:].repeat(_BAND_STEPS), _UNKNOWN)
    return padded, offsets + _BAND_STEPS * np.arange(len(offsets))


def find_best_substring_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance to any substring of `text` and the first such match's end (Myers, 1999)."""
    masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    full_mask = 2 ** len(pattern) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, start=1):
        match_mask = masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        best = min(best, (distance, end))
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return best


class ItemIndex:
    """An index of benchmark items that adds random embeddings until its `recall` reaches the target.

    Recall is estimated on copies of the items with the maximum allowed number of random edits, so it is
    higher for closer matches. Exact matches are always found.
    """

    def __init__(
        self, texts: pa.Array, max_edits: Fraction, min_words: int, target: float
    ) -> None:
        self._vocabulary, codes, offsets = self._split(texts)
        eligible_rows = np.flatnonzero(np.diff(offsets) >= max(min_words, 1))
        self._item_rows = eligible_rows
        self._sizes = np.diff(offsets)[eligible_rows]
        self._symbols = (
            codes[concat_ranges(offsets[eligible_rows], self._sizes)].astype(np.int64)
            + 1
        )
        self._offsets = sizes_to_offsets(self._sizes)
        self._allowed = self._sizes * max_edits.numerator // max_edits.denominator
        self._item_words = _BitmapFilter(
            _extend_hashes(
                _extend_hashes(0, parent_row_indices(self._sizes)), self._symbols
            )
        )
        self.repetitions: list[_Repetition] = []
        self.recall = self._repeat_until(target) if len(eligible_rows) else 1.0

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """Return the best match per text and item as (text row, item row, edits, start word, exclusive end word)."""
        vocabulary, codes, offsets = self._split(texts)
        symbols, offsets = _padded(
            (lookup_word_indices(vocabulary, self._vocabulary) + 1).take(codes), offsets
        )
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, start, end in self._windows(symbols, offsets):
            pattern = self._words_of(item)
            window = symbols[start:end].tolist()
            edits, match_end = find_best_substring_match(pattern, window)
            if edits <= self._allowed[item]:
                length = find_best_substring_match(
                    pattern[::-1], window[:match_end][::-1]
                )[1]
                match_end += start - int(offsets[row])
                best[row, item] = min(
                    best.get((row, item), (edits + 1,)),
                    (edits, match_end - length, match_end),
                )
        return [
            (row, int(self._item_rows[item]), *match)
            for (row, item), match in best.items()
        ]

    def _split(self, texts: pa.Array) -> Words:
        return split_alphanumeric_words(texts)

    def _windows(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int, int, int]]:
        """Return the candidate windows around band collisions as (row, item, start, end).

        Each window is widened by the allowed edits and kept only if it shares enough words with its item.
        """
        windows = set()
        for repetition in self.repetitions:
            for items, item_positions, text_positions in repetition.collisions(symbols):
                rows = np.searchsorted(offsets, text_positions, "right") - 1
                starts = np.maximum(
                    text_positions - item_positions - self._allowed[items],
                    offsets[rows],
                )
                ends = (
                    text_positions
                    - item_positions
                    + self._sizes[items]
                    + self._allowed[items]
                )
                ends = np.minimum(ends, offsets[rows + 1] - _BAND_STEPS)
                is_candidate = (
                    self._common_words(symbols, items, starts, ends)
                    >= (self._sizes - self._allowed)[items]
                )
                windows.update(
                    zip(
                        *(
                            column[is_candidate].tolist()
                            for column in (rows, items, starts, ends)
                        )
                    )
                )
        return windows

    def _common_words(
        self,
        symbols: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the number of words in each window that also occur in its item."""
        counts = np.zeros(len(items))
        sizes = np.maximum(ends - starts, 0)
        for batch in slice_by_size(sizes, _WINDOW_WORDS_PER_BATCH):
            window_ids = parent_row_indices(sizes[batch])
            keys = _extend_hashes(
                _extend_hashes(0, items[batch])[window_ids],
                symbols[concat_ranges(starts[batch], sizes[batch])],
            )
            counts[batch] = np.bincount(
                window_ids, self._item_words.may_hold(keys), batch.stop - batch.start
            )
        return counts

    def _words_of(self, item: int) -> list[int]:
        return self._symbols[self._offsets[item] : self._offsets[item + 1]].tolist()

    def _edited(self, item: int, rng: np.random.Generator) -> list[int]:
        words = self._words_of(item)
        for position in sorted(
            rng.choice(len(words), self._allowed[item], replace=False), reverse=True
        ):
            words[position : position + 1] = (
                [],
                [_UNKNOWN],
                [_UNKNOWN, words[position]],
            )[rng.integers(3)]
        return words

    def _repeat_until(self, target: float) -> float:
        rng = np.random.default_rng(0)
        trial_items = rng.integers(len(self._sizes), size=_RECALL_TRIALS)
        trial_items = trial_items[
            next(slice_by_size(self._sizes[trial_items], _WINDOW_WORDS_PER_BATCH))
        ]
        edited_items = [self._edited(item, rng) for item in trial_items]
        trial_symbols, offsets = _padded(
            np.concatenate(edited_items), sizes_to_offsets(list(map(len, edited_items)))
        )
        is_found = np.zeros(len(trial_items), bool)
        is_indexed = np.zeros(len(self._sizes), bool)
        while is_found.mean() < target or not is_indexed.all():
            if len(self.repetitions) == _MAX_REPETITIONS:
                raise ValueError(
                    f"a recall of {target} is out of reach with so many edits allowed"
                )
            self.repetitions.append(
                _Repetition.draw(
                    self._symbols, self._offsets, len(self._vocabulary) + 1, rng
                )
            )
            for buckets in self.repetitions[-1].buckets:
                is_indexed[distinct(buckets.items)] = True
            for items, _, text_positions in self.repetitions[-1].collisions(
                trial_symbols
            ):
                trial_ids = np.searchsorted(offsets, text_positions, "right") - 1
                is_found[trial_ids[trial_items[trial_ids] == items]] = True
        return float(is_found.mean())


class VerbatimIndex(ItemIndex):
    """An exact-match index for items of any length. In scripts without spaces, a match may start and end anywhere."""

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts, Fraction(0), min_words=1, target=1.0)

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """Return the first match per text and item, with its span expanded to word boundaries."""
        if not (matches := super().search(texts)):
            return []
        words = split_alphanumeric_words(texts)
        tokens, token_to_word = split_unspaced_scripts(words)
        rows, items, edits, starts, ends = np.array(matches).T
        starts, last_words = (
            token_to_word[tokens.offsets[rows] + positions] - words.offsets[rows]
            for positions in (starts, ends - 1)
        )
        return list(
            zip(
                *(
                    column.tolist()
                    for column in (rows, items, edits, starts, last_words + 1)
                )
            )
        )

    def _split(self, texts: pa.Array) -> Words:
        return split_unspaced_scripts(split_alphanumeric_words(texts))[0]
