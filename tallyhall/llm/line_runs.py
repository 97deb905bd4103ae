"""Find the shortest runs of lines that reach the minimum block length, forwards and backwards from every line.

These runs cover every block: each line either starts a forward run within the block or lies in the backward
run from the block's last line. The runs within a block do not depend on the surrounding text.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import md5
from itertools import accumulate

PADDING = " \t\r"

# (start line, line count, character offset, character count, digest)
Run = tuple[int, int, int, int, bytes]


def find_shortest_runs(text: str, min_chars: int) -> Iterator[Run]:
    """Yield the shortest multi-line runs that reach `min_chars`, at most two per line. `min_chars` must be positive."""
    lines = [line.strip(PADDING) for line in text.split("\n")]
    nonblank = [line_no for line_no, line in enumerate(lines) if line]
    offsets = [0, *accumulate(len(lines[line_no]) for line_no in nonblank)]

    def generate_runs(
        first: int, end: int, blank_counts: range, leading_blanks: bool
    ) -> Iterator[Run]:
        """Yield a run over `nonblank[first:end]` for each count of leading or trailing blank lines."""
        start_line = nonblank[first]
        num_lines = nonblank[end - 1] - nonblank[first] + 1
        if not blank_counts or num_lines + blank_counts[-1] == 1:
            return
        # Hash only the count of blank lines, to avoid rehashing a long sequence of them from each one.
        content_digest = md5(
            "".join(
                [
                    f"{line_no - start_line} {lines[line_no]}\n"
                    for line_no in nonblank[first:end]
                ]
            ).encode()
        ).digest()
        for num_blanks in blank_counts:
            num_leading = num_blanks if leading_blanks else 0
            if num_lines + num_blanks > 1:
                digest = md5(
                    b"%b%d %d" % (content_digest, num_leading, num_blanks)
                ).digest()
                yield start_line - num_leading, num_lines + num_blanks, offsets[
                    first
                ], offsets[end] - offsets[first], digest

    for i, (prev_line_no, line_no, next_line_no) in enumerate(
        zip([-1, *nonblank], nonblank, [*nonblank[1:], len(lines)])
    ):
        if (end := bisect_left(offsets, offsets[i] + min_chars)) < len(offsets):
            yield from generate_runs(
                i, end, range(line_no - prev_line_no), leading_blanks=True
            )
        if (first := bisect_right(offsets, offsets[i + 1] - min_chars) - 1) >= 0:
            is_also_forward_run = offsets[i] - offsets[first] < min_chars
            yield from generate_runs(
                first,
                i + 1,
                range(is_also_forward_run, next_line_no - line_no),
                leading_blanks=False,
            )
