"""Bin-packing planner that fills sequences using only a histogram of piece lengths.

Plan size and planning time depend on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, combinations_with_replacement
from typing import NamedTuple


class Pattern(NamedTuple):
    """A packing pattern: `repeats` sequences that each contain pieces of the given `lengths`."""

    lengths: tuple[int, ...]
    repeats: int


class _PieceInventory:
    """Counts of unpacked pieces, indexed to look up combinations of one, two or three by total length."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = Counter(counts)
        # Store only the shorter length of each pair. The most balanced pairs are appended last and used
        # first, which saves the shortest pieces for gaps that nothing else fits.
        self._pairs: dict[int, list[int]] = defaultdict(list)
        for short_length, long_length in combinations_with_replacement(
            sorted(counts), 2
        ):
            if short_length + long_length < capacity:
                self._pairs[short_length + long_length].append(short_length)

    def available(self, lengths: tuple[int, ...]) -> int:
        """Return how many times the combination can be formed from the remaining pieces."""
        return min(self.counts[length] // lengths.count(length) for length in lengths)

    def take(self, lengths: tuple[int, ...], repeats: int) -> Pattern:
        for length in lengths:
            self.counts[length] -= repeats
        return Pattern(lengths, repeats)

    def summing_to(self, gap: int, num_pieces: int) -> Iterator[tuple[int, ...]]:
        """Yield candidate combinations of `num_pieces` lengths that sum to `gap`. Triples extend an indexed pair."""
        if num_pieces == 1:
            yield (gap,)
        elif num_pieces == 2:
            short_lengths = self._pairs[gap]
            for index in reversed(range(len(short_lengths))):
                short_length = short_lengths[index]
                if self.counts[short_length] and self.counts[gap - short_length]:
                    yield gap - short_length, short_length
                else:
                    del short_lengths[index]
        else:
            for short_length in range(gap // 3, 0, -1):
                for pair in self.summing_to(gap - short_length, 2):
                    if not self.counts[short_length]:
                        break
                    yield *pair, short_length


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that together contain exactly `counts[length]` pieces of each length.

    In descending length order, each piece is first paired with one that fills the sequence exactly, which
    is optimal for those two. Remaining gaps are then filled exactly with two or three pieces, and the rest
    are packed with best-fit decreasing. When short pieces are scarce, it helps to conserve them by first
    pairing pieces over half the capacity with a near fit that leaves some slack. Planning is cheap, so
    several slack values are tried and the plan with the fewest sequences is returned.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be from 1 to {capacity}")
    plans = [
        _plan_with_slack(counts, capacity, slack)
        for slack in sorted({0, capacity // 512, capacity // 128, capacity // 32})
    ]
    return min(plans, key=lambda patterns: sum(pattern.repeats for pattern in patterns))


def _plan_with_slack(
    counts: Mapping[int, int], capacity: int, slack: int
) -> list[Pattern]:
    inventory = _PieceInventory(counts, capacity)
    patterns = []

    def find_exact_single(gap: int) -> Iterator[tuple[int, ...]]:
        return inventory.summing_to(gap, 1)

    def find_single_within_slack(gap: int) -> Iterator[tuple[int, ...]]:
        return (
            (gap - padding,)
            for padding in range(1, min(slack + 1, gap))
            if 2 * gap < capacity
        )

    def find_exact_pair_or_triple(gap: int) -> Iterator[tuple[int, ...]]:
        return chain(inventory.summing_to(gap, 2), inventory.summing_to(gap, 3))

    for find_complements in (
        find_exact_single,
        find_single_within_slack,
        find_exact_pair_or_triple,
    ):
        for first_length in sorted(counts, reverse=True):
            complements = find_complements(capacity - first_length)
            while inventory.counts[first_length] and (
                complement := next(complements, None)
            ):
                if repeats := inventory.available((first_length, *complement)):
                    patterns.append(
                        inventory.take((first_length, *complement), repeats)
                    )
    return patterns + _best_fit_decreasing(inventory.counts, capacity)


def _best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack pieces with best-fit decreasing, updating sequences with identical contents in bulk."""
    bins: list[tuple[int, Pattern]] = []

    def add_pattern(lengths: tuple[int, ...], repeats: int) -> None:
        if lengths and repeats:
            insort(bins, (capacity - sum(lengths), Pattern(lengths, repeats)))

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit_index = bisect_left(bins, (length,))
            gap, best_fit = (
                bins.pop(best_fit_index)
                if best_fit_index < len(bins)
                else (capacity, Pattern((), remaining))
            )
            pieces_per_bin = min(gap // length, remaining)
            num_bins = min(best_fit.repeats, remaining // pieces_per_bin)
            add_pattern(best_fit.lengths + (length,) * pieces_per_bin, num_bins)
            add_pattern(best_fit.lengths, best_fit.repeats - num_bins)
            remaining -= pieces_per_bin * num_bins
    return [pattern for _, pattern in bins]
