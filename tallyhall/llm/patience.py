"""Patience diff: align two sequences of lines, anchored on the lines that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Lines = Sequence[Hashable]
Match = tuple[int, int]


def align(target: Lines, source: Lines) -> list[Match]:
    """Return the (target, source) index pairs of matching lines, increasing on both sides.

    The longest increasing subsequence of unique common lines provides the anchors. Each anchor is
    extended over the matching lines around it, and the remaining gaps are aligned in the same way.
    """
    matches = []
    gaps = [(range(len(target)), range(len(source)))]
    while gaps:
        target_gap, source_gap = gaps.pop()
        anchors = _longest_increasing_subsequence(
            _find_anchors(target, target_gap, source, source_gap)
        )
        target_cursor = target_gap.start
        source_cursor = source_gap.start
        for (start, source_start), (limit, source_limit) in zip(
            anchors, [*anchors[1:], (target_gap.stop, source_gap.stop)]
        ):
            shift, end = source_start - start, start + 1
            while (
                start > max(target_cursor, source_cursor - shift)
                and target[start - 1] == source[start - 1 + shift]
            ):
                start -= 1
            while (
                end < min(limit, source_limit - shift)
                and target[end] == source[end + shift]
            ):
                end += 1
            matches += [(pos, pos + shift) for pos in range(start, end)]
            if target_cursor < start and source_cursor < start + shift:
                gaps.append(
                    (range(target_cursor, start), range(source_cursor, start + shift))
                )
            target_cursor, source_cursor = end, end + shift
        if (
            anchors
            and target_cursor < target_gap.stop
            and source_cursor < source_gap.stop
        ):
            gaps.append(
                (
                    range(target_cursor, target_gap.stop),
                    range(source_cursor, source_gap.stop),
                )
            )
    return sorted(matches)


def align_with_moves(target: Lines, source: Lines) -> list[Match]:
    """Like `align`, but repeatedly realign the unmatched target lines to find moved and duplicated blocks."""
    remaining, matches = list(target), []
    while new_matches := align(remaining, source):
        matches += new_matches
        for pos, _ in new_matches:
            remaining[pos] = object()
    return sorted(matches)


def _find_anchors(
    target: Lines, target_gap: range, source: Lines, source_gap: range
) -> list[Match]:
    """Match the lines that occur exactly once in each gap, falling back to first occurrences if there are none."""
    first_in_source = {source[pos]: pos for pos in reversed(source_gap)}
    first_in_target = {
        target[pos]: pos
        for pos in reversed(target_gap)
        if target[pos] in first_in_source
    }
    if not first_in_target:
        return []
    counts = Counter(
        [
            *target[target_gap.start : target_gap.stop],
            *source[source_gap.start : source_gap.stop],
        ]
    )
    unique_lines = [line for line in first_in_target if counts[line] == 2]
    return sorted(
        (first_in_target[line], first_in_source[line])
        for line in unique_lines or first_in_target
    )


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence of matches with increasing source indices.

    Uses patience sorting: each match goes on the leftmost pile it fits, with a back-pointer to the top
    of the previous pile.
    """
    pile_tops, predecessors = [], {}
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
