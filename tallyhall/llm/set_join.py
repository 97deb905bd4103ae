"""Exact Jaccard similarity join within one tile, using both skipping techniques from Wang et al. (2017).

Each set is given by its `size` and its `shared` elements in a global order, rarest first. Elements unique
to a set would sort first; they are omitted but still count towards positions. `probes` identifies the
shared elements that are in the set's prefix and whose posting lists belong to this tile.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyhall.llm.arrays import (
    InvertedIndex,
    run_start_mask,
    parent_row_indices,
    concat_ranges,
    get_list_buffers,
)
from tallyhall.llm.links import LinkArrays

_INT64_MAX = np.iinfo(np.int64).max


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the overlap two sets need to reach the threshold, given the sum of their sizes."""
    return -(
        -sizes * threshold.numerator // (threshold.numerator + threshold.denominator)
    )


class _SkippingIndex:
    """Posting lists of prefix elements, grouped into blocks by set size and sorted by position.

    The overlap of two sets is bounded by what remains from their first common element on. Once an entry
    fails this positional filter, so do all later entries in its block, and they are skipped.
    """

    def __init__(
        self,
        elements: np.ndarray,
        set_ids: np.ndarray,
        sizes: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        order = np.lexsort((positions, sizes, elements))
        block_keys = (elements << 32 | sizes)[order]
        is_block_start = run_start_mask(block_keys)
        self._sets = set_ids[order]
        self._block_keys = block_keys[is_block_start]
        self._block_starts = np.flatnonzero(is_block_start)
        self._entry_keys = (is_block_start.cumsum() - 1) << 32 | positions[order]

    def meet(
        self,
        elements: np.ndarray,
        positions: np.ndarray,
        size: int,
        threshold: Fraction,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets that pass the size and positional filters, with each match's position in the probe set."""
        numer = threshold.numerator
        denom = threshold.denominator
        min_size = -(-size * numer // denom)
        max_size = (size - positions) * (numer + denom) // numer - size
        first_block = self._block_keys.searchsorted(elements << 32 | min_size)
        block_counts = np.maximum(
            self._block_keys.searchsorted(elements << 32 | max_size, "right")
            - first_block,
            0,
        )
        blocks = concat_ranges(first_block, block_counts)
        set_sizes = self._block_keys[blocks] & 0xFFFFFFFF
        starts = self._block_starts[blocks]
        max_position = set_sizes - _min_overlap(size + set_sizes, threshold)
        entry_counts = (
            self._entry_keys.searchsorted((blocks << 32) + max_position, "right")
            - starts
        )
        return self._sets[concat_ranges(starts, entry_counts)], positions.repeat(
            block_counts
        ).repeat(entry_counts)


class _OverlapCounter:
    """Counts a set's overlap with each set in the tile, incrementally from the previous set's result.

    Sets in the same tile are likely to be similar, in which case only the posting lists of their small
    symmetric difference are read. Otherwise the counts are recomputed from scratch.
    """

    def __init__(
        self,
        postings: InvertedIndex,
        set_ids: np.ndarray,
        element_count: int,
        set_count: int,
    ) -> None:
        self._lists, self._holders = postings, set_ids
        self._elements = np.zeros(0, np.int64)
        self._is_held = np.zeros(element_count, bool)
        self._overlaps = np.zeros(set_count, np.int64)

    def of(self, elements: np.ndarray) -> np.ndarray:
        added = elements[~self._is_held[elements]]
        self._is_held[self._elements] = False
        self._is_held[elements] = True
        removed = self._elements[~self._is_held[self._elements]]
        if len(added) + len(removed) < len(elements):
            self._overlaps += self._count(added) - self._count(removed)
        else:
            self._overlaps = self._count(elements)
        self._elements = elements
        return self._overlaps

    def _count(self, elements: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._holders[self._lists.places_of(elements)[0]],
            minlength=len(self._overlaps),
        )


def join_tile(
    tile: pa.RecordBatch, reach: np.ndarray, threshold: Fraction
) -> Iterator[LinkArrays]:
    """Yield the pairs that meet the threshold and whose first common element has its posting list in this tile."""
    sizes = tile["size"].to_numpy()
    hashes, offsets = get_list_buffers(tile["shared"])
    distinct, elements = np.unique(hashes, return_inverse=True)
    set_ids = parent_row_indices(np.diff(offsets))
    postings = InvertedIndex(elements[: offsets[reach[-1]]], len(distinct))
    positions = concat_ranges(sizes - np.diff(offsets), np.diff(offsets))

    probes, probe_offsets = get_list_buffers(tile["probes"])
    probes = probes + offsets[:-1].repeat(np.diff(probe_offsets))
    is_probe = np.bincount(probes, minlength=len(elements)) > 0
    entries = probes[: probe_offsets[reach[-1]]]
    index = _SkippingIndex(
        elements[entries], set_ids[entries], sizes[set_ids[entries]], positions[entries]
    )
    overlaps = _OverlapCounter(postings, set_ids, len(distinct), len(sizes))

    for row in np.flatnonzero(reach):
        row_probes = probes[probe_offsets[row] : probe_offsets[row + 1]]
        first_match = np.full(len(sizes), _INT64_MAX)
        np.minimum.at(
            first_match,
            *index.meet(
                elements[row_probes], positions[row_probes], sizes[row], threshold
            )
        )

        other_tile_entries = offsets[row] + np.flatnonzero(
            ~is_probe[offsets[row] : row_probes.max()]
        )
        hits, hit_counts = postings.places_of(elements[other_tile_entries])
        is_earlier_match = (
            positions[other_tile_entries].repeat(hit_counts)
            < first_match[set_ids[hits]]
        )
        first_match[set_ids[hits[is_earlier_match]]] = _INT64_MAX

        candidates = np.flatnonzero(first_match[: reach[row]] < _INT64_MAX)
        if len(candidates):
            overlap = overlaps.of(elements[offsets[row] : offsets[row + 1]])[candidates]
            size_sum = sizes[row] + sizes[candidates]
            is_similar = overlap >= _min_overlap(size_sum, threshold)
            yield candidates[is_similar], np.full(is_similar.sum(), row), (
                overlap / (size_sum - overlap)
            )[is_similar]
