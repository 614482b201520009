"""Array helpers for work inside tasks.

A list of lists is held as one flat array and its *offsets*: list ``i`` runs from ``offsets[i]`` to
``offsets[i + 1]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on this much text at a time, or on one document if that is longer.
SLICE_BYTES = 4 * 1024 * 1024

_ROW_BYTES = 16
_HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def slices_by_size(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut non-null strings or binaries into runs of about ``limit`` bytes."""
    before = lengths_to_offsets(pc.binary_length(values).to_numpy() + _ROW_BYTES)[:-1]
    _, offsets = find_runs(before // limit)
    return (slice(start, stop) for start, stop in pairwise(offsets.tolist()))


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of each run of equal neighbours, and the offsets of these runs."""
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.append(starts, len(keys))


def run_start_mask(keys: np.ndarray) -> np.ndarray:
    """Whether each element is the first or differs from the one before it."""
    changed = np.ones(len(keys), bool)
    changed[1:] = keys[1:] != keys[:-1]
    return changed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indexes(offsets: np.ndarray) -> np.ndarray:
    """The number of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one after the other."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of non-null strings or binaries, without copying the bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary per list, which holds the bytes of its elements."""
    bounds = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds, content])


def from_binary_array(
    binaries: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """The elements and offsets that :func:`as_binaries` was given."""
    data, offsets = flat_bytes(binaries)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The lists as an Arrow array."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = values * _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIERS[1]
    return values


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """The start of every ``width`` consecutive elements of one list."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def doubling_steps(width: int) -> Iterator[int]:
    """The shifts by which windows of one element grow to ``width``, at most doubling each time."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        covered += step
        yield step


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive hashes."""
    for step in doubling_steps(width):
        hashes = mix64(hashes[:-step] + np.uint64(step)) + hashes[step:]
    return hashes
