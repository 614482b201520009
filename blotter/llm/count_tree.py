"""An R-tree over count vectors for set similarity search (Zhang, Li, Wang et al., 2017).

Tokens are hashed into groups, and each set is represented by its vector of token counts per group.
Two sets share at most the smaller count in each group, so the sum of the element-wise minima is an
upper bound on their overlap. The same sum against a bounding box's upper corner bounds the overlap
with every set in the box.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, Self, TypeVar

import numpy as np
from pyspark.sql import Column

from blotter.llm import arrays

GROUPS = 256
_FANOUT = 4
_LEAF_POINTS = 16

_Numbers = TypeVar("_Numbers", int, np.ndarray, Column)


def is_similar(
    overlap: _Numbers, size_a: _Numbers, size_b: _Numbers, threshold: Fraction
) -> _Numbers:
    """Return whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


class CountVectors(NamedTuple):
    """Sets encoded as count vectors. ``sizes`` may include uncounted tokens that cannot overlap."""

    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray) -> Self:
        """Build count vectors by counting each set's 64-bit token hashes per group."""
        groups = (tokens >> np.uint64(32)).astype(np.int64) % GROUPS
        counts = np.bincount(
            arrays.parent_indexes(offsets) * GROUPS + groups, None, len(sizes) * GROUPS
        )
        return cls(counts.astype(np.int32).reshape(-1, GROUPS), sizes)


@dataclass(frozen=True)
class Box:
    """An R-tree node with its member indexes, upper corner, minimum set size and children."""

    members: np.ndarray
    upper: np.ndarray
    smallest: int
    children: tuple["Box", ...]

    @classmethod
    def around(cls, members: np.ndarray, vectors: CountVectors) -> Self:
        """Bulk-load a tree top-down, splitting each node on its highest-variance dimension."""
        counts, children = vectors.counts[members], ()
        if len(members) > _LEAF_POINTS:
            ordered = members[np.argsort(counts[:, counts.var(axis=0).argmax()])]
            n_children = min(_FANOUT, -(-len(members) // _LEAF_POINTS))
            children = tuple(
                cls.around(chunk, vectors)
                for chunk in np.array_split(ordered, n_children)
            )
        return cls(members, counts.max(axis=0), vectors.sizes[members].min(), children)

    def candidates(
        self, queries: np.ndarray, vectors: CountVectors, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's candidate (query, member) pairs, by descending overlap bound."""
        counts = vectors.counts[queries]
        sizes = vectors.sizes[queries]
        bounds = np.minimum(counts, self.upper).sum(axis=1)
        query_mask = is_similar(bounds, sizes, self.smallest, threshold)
        if not query_mask.any():
            return
        queries = queries[query_mask]
        for child in self.children:
            yield from child.candidates(queries, vectors, threshold)
        if not self.children:
            bounds = np.minimum(
                counts[query_mask, None], vectors.counts[self.members]
            ).sum(axis=2)
            member_sizes = vectors.sizes[self.members]
            pair_mask = is_similar(
                bounds, sizes[query_mask, None], member_sizes, threshold
            )
            query_idx, member_idx = pair_mask.nonzero()
            order = np.argsort(-bounds[query_idx, member_idx])
            yield queries[query_idx[order]], self.members[member_idx[order]]
