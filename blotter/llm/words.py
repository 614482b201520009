"""Vectorized word splitting, hashing and caching. Words are delimited by ASCII whitespace."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from blotter.llm.arrays import lengths_to_offsets, concat_ranges


class Words(NamedTuple):
    """A flat array of words from multiple texts, with the offsets of each text's words."""

    values: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into words."""
    parts = pc.ascii_split_whitespace(texts)
    values = parts.flatten()
    is_nonempty = pc.binary_length(values).to_numpy() > 0
    offsets = parts.offsets.to_numpy().astype(np.int64)
    return Words(
        values.filter(is_nonempty),
        offsets - np.searchsorted(np.flatnonzero(~is_nonempty), offsets),
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per word, as an array of shape ``(2, len(words))``."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(False)))
    halves = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    return halves.take(encoded.indices.to_numpy(), axis=1)


class WordCache:
    """A size-limited cache for an expensive function that encodes each word as a list of ids.

    Most words recur, so each task encodes only a small fraction of them.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = 32 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all words and the offsets of each text's ids."""
        if self._words.nbytes + self._numbers.nbytes > self._max_bytes:
            self._forget()
        encoded = words.values.cast(pa.string()).dictionary_encode()
        cache_indices = self._places(encoded.dictionary)[encoded.indices.to_numpy()]
        id_offsets = self._numbers.offsets.to_numpy()
        lengths = np.diff(id_offsets)[cache_indices]
        ids = self._numbers.values.to_numpy()[
            concat_ranges(id_offsets[cache_indices], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[words.offsets]

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any cache misses."""
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        if len(new_words):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._numbers = pa.concat_arrays([self._numbers, self._encode(new_words)])
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._numbers = pa.array([], pa.list_(pa.int32()))
