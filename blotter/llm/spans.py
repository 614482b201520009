"""Spans to remove from the documents in a block."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from blotter.llm import arrays

SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint word or byte ranges in a block, with the block's document ``offsets``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def merged(cls, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> Self:
        """Merge overlapping or adjacent spans within each document."""
        starts, ends = np.sort(starts), np.sort(ends)
        is_span_start = arrays.run_start_mask(np.searchsorted(offsets, starts, "right"))
        is_span_start[1:] |= starts[1:] > ends[:-1]
        return cls(starts[is_span_start], ends[np.roll(is_span_start, -1)], offsets)

    def by_document(self) -> pa.ListArray:
        """Return each document's spans with document-relative offsets and exclusive ends."""
        span_offsets = np.searchsorted(self.starts, self.offsets)
        doc_starts = self.offsets[arrays.parent_indexes(span_offsets)]
        fields = [self.starts - doc_starts, self.ends - doc_starts]
        return arrays.to_list_array(
            pa.StructArray.from_arrays(fields, ["start", "end"]), span_offsets
        )

    def remainder(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of elements outside the spans and the document offsets after filtering."""
        boundaries = np.column_stack([self.starts, self.ends]).ravel()
        lengths = np.diff(boundaries, prepend=0, append=self.offsets[-1])
        span_offsets = np.searchsorted(self.starts, self.offsets)
        n_removed_before = arrays.lengths_to_offsets(self.ends - self.starts)[
            span_offsets
        ]
        return (
            np.repeat(np.arange(len(lengths)) % 2 == 0, lengths),
            self.offsets - n_removed_before,
        )
