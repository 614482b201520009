"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011).

Examples are numbered and partitioned into blocks. Each term has a posting list and a maximum weight
per block. The dot product of the query weights and these maxima is an upper bound on every score in
a block. Blocks are scored in descending order of their bound, until none can beat the k-th best
score.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from blotter.llm import arrays

BLOCK_EXAMPLES = 64

# Scores are rounded to multiples of this, so that ties do not depend on summation order.
_RESOLUTION = 2.0**-30


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and example, with ``starts`` and ``maxima`` per term and block."""

    examples: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_terms: int
    ) -> Self:
        """Build an index from sparse vectors with positive weights.

        The bounds are tighter when similar vectors are adjacent.
        """
        n_blocks = (len(offsets) - 1) // BLOCK_EXAMPLES + 1
        order = np.argsort(terms, kind="stable")
        examples = arrays.parent_indexes(offsets)[order].astype(np.int32)
        weights = weights[order]
        cells = (
            terms[order].astype(np.int64) * (n_blocks + 1) + examples // BLOCK_EXAMPLES
        )
        starts = np.searchsorted(cells, np.arange(n_terms * (n_blocks + 1))).astype(
            np.int32
        )
        maxima = np.zeros(len(starts))
        np.maximum.at(maxima, cells, weights)
        shape = (n_terms, n_blocks + 1)
        return cls(examples, weights, starts.reshape(shape), maxima.reshape(shape))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` examples with a positive score.

        Fewer than ``k`` may match. Ties are broken by lowest id.
        """
        upper_bounds = weights @ self.maxima[terms]
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = 8
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            ids, scores = self._score(blocks, terms, weights)
            if len(scores) > k:
                in_top_k = scores >= np.partition(scores, -k)[-k]
                ids, scores = ids[in_top_k], scores[in_top_k]
            top_ids = np.concatenate([top_ids, ids])
            top_scores = np.concatenate([top_scores, scores])
            order = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[order]
            top_scores = top_scores[order]
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= top_scores[-1] - _RESOLUTION]
            batch_size *= 4
        return top_ids, top_scores

    def _score(
        self, blocks: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of examples in ``blocks`` that contain a query term."""
        starts = self.starts[terms[:, None], blocks].ravel()
        lengths = self.starts[terms[:, None], blocks + 1].ravel() - starts
        postings = arrays.concat_ranges(starts, lengths)
        term_idx, block_idx = np.divmod(
            np.repeat(np.arange(len(starts)), lengths), len(blocks)
        )
        slots = block_idx * BLOCK_EXAMPLES + self.examples[postings] % BLOCK_EXAMPLES
        dot_products = np.bincount(slots, self.weights[postings] * weights[term_idx])
        block_idx, positions = np.divmod(np.flatnonzero(dot_products), BLOCK_EXAMPLES)
        scores = np.rint(dot_products[dot_products > 0] / _RESOLUTION) * _RESOLUTION
        return blocks[block_idx] * BLOCK_EXAMPLES + positions, scores
