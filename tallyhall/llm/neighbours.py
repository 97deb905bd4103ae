"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from tallyhall.llm.arrays import run_start_mask, parent_row_indices, concat_ranges

BLOCK_VECTORS = 32

_FIRST_BLOCKS = 4

# Floating-point sums vary slightly with summation order. Round cosines so that such values tie.
_DIGITS = 12


class BlockMaxIndex:
    """An inverted index that splits each term's postings into segments, one per block of consecutive vectors.

    Each segment stores its maximum weight. Weights must be non-negative. The upper bounds are tightest
    when similar vectors are adjacent in the input.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        term_count: int,
    ) -> None:
        term_order = np.argsort(terms, kind="stable")
        terms = terms[term_order]
        self._weights = weights[term_order]
        self._vectors = parent_row_indices(np.diff(offsets))[term_order]
        self._starts = np.flatnonzero(
            run_start_mask(terms) | run_start_mask(self._vectors // BLOCK_VECTORS)
        )
        self._sizes = np.diff(self._starts, append=len(terms))
        self._blocks = self._vectors[self._starts] // BLOCK_VECTORS
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._first_part = np.searchsorted(
            terms[self._starts], np.arange(term_count + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of the top `k` vectors with a positive similarity.

        Ties are broken by lowest index. Blocks are scored in descending order of their upper bound,
        stopping once no remaining block can affect the top `k`.
        """
        segment_counts = self._first_part[terms + 1] - self._first_part[terms]
        segments = concat_ranges(self._first_part[terms], segment_counts)
        query_weights = weights.repeat(segment_counts)
        upper_bounds = np.bincount(
            self._blocks[segments], query_weights * self._maxima[segments]
        ).round(_DIGITS)
        block_order = np.argsort(-upper_bounds)
        block_ranks = np.argsort(block_order)[self._blocks[segments]]

        vectors = np.zeros(0, np.int64)
        cosines = np.zeros(0)
        start_rank = 0
        while start_rank < len(upper_bounds) and (
            len(vectors) < k or upper_bounds[block_order[start_rank]] >= cosines[-1]
        ):
            end_rank = 2 * start_rank + _FIRST_BLOCKS
            selected = np.flatnonzero(
                (block_ranks >= start_rank) & (block_ranks < end_rank)
            )
            sizes = self._sizes[segments[selected]]
            postings = concat_ranges(self._starts[segments[selected]], sizes)
            scores = np.bincount(
                self._vectors[postings],
                self._weights[postings] * query_weights[selected].repeat(sizes),
            )
            candidates = np.flatnonzero(scores)
            vectors = np.append(vectors, candidates)
            cosines = np.append(cosines, scores[candidates].round(_DIGITS))
            top_k = np.lexsort((vectors, -cosines))[:k]
            vectors = vectors[top_k]
            cosines = cosines[top_k]
            start_rank = end_rank
        return vectors, cosines
