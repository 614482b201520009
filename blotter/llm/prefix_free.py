"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A *trigger* is a position where the hash of an eight-byte sliding window is below a threshold. A
*phrase* spans from one trigger to the end of the next, or from or to a text boundary. As a result,
no phrase suffix longer than a trigger is a proper prefix of another. Text suffixes can therefore be
sorted by the remainder of their phrase, with ties broken by the phrases that follow. The first sort
key comes from the dictionary of distinct phrases and the second from the parse (the sequence of
phrases); for repetitive text, both are much shorter than the text.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from blotter.llm import arrays

TRIGGER_BYTES = 8
MEAN_PHRASE_BYTES = 32


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Hash the eight-byte window starting at each position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(TRIGGER_BYTES, np.uint8)])
    return arrays.mix64(np.ndarray(len(data), "<u8", padded, strides=(1,)))


@dataclass(frozen=True)
class PrefixFreeParse:
    """Phrases of concatenated texts, with flags for those that start on a trigger or end a text."""

    starts: np.ndarray
    ends: np.ndarray
    on_trigger: np.ndarray
    is_last: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray) -> Self:
        """Parse texts, given the :func:`rolling_hashes` of their bytes."""
        is_trigger = hashes < np.uint64(2**64 // MEAN_PHRASE_BYTES)
        tail_lengths = np.minimum(np.diff(offsets), TRIGGER_BYTES - 1)
        is_trigger[arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = (
            False
        )
        is_start = is_trigger.copy()
        is_start[offsets[:-1][tail_lengths > 0]] = True
        starts = np.flatnonzero(is_start)
        next_starts = np.append(starts, len(hashes))[1:]
        is_last = np.zeros(len(starts), bool)
        is_last[np.searchsorted(next_starts, offsets[1:][tail_lengths > 0])] = True
        ends = np.where(is_last, next_starts, next_starts + TRIGGER_BYTES)
        return cls(starts, ends, is_trigger[starts], is_last)

    def is_whole(self) -> np.ndarray:
        """Flag phrases bounded by two triggers, which parse the same wherever their bytes occur."""
        return self.on_trigger & ~self.is_last


def suffix_order(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Sort positions in concatenated texts by their suffix, up to the end of their own text."""
    parse = PrefixFreeParse.of(rolling_hashes(data), offsets)
    lengths = parse.ends - parse.starts
    phrase_bytes = data[arrays.concat_ranges(parse.starts, lengths)]
    phrases = arrays.to_binary_array(
        phrase_bytes, arrays.lengths_to_offsets(lengths)
    ).dictionary_encode()
    dictionary, dictionary_offsets = arrays.flat_bytes(phrases.dictionary)
    entry_starts = dictionary_offsets[phrases.indices.to_numpy()]

    dictionary_ranks = suffix_ranks(dictionary, dictionary_offsets)
    parse_offsets = np.append(0, np.flatnonzero(parse.is_last) + 1)
    parse_ranks = suffix_ranks(dictionary_ranks[entry_starts], parse_offsets)
    next_ranks = np.where(parse.is_last, 0, np.roll(parse_ranks, -1) + 1)

    phrase_idx = np.searchsorted(parse.starts, positions, "right") - 1
    remainder_ranks = dictionary_ranks[
        (entry_starts - parse.starts)[phrase_idx] + positions
    ]
    return positions[
        np.argsort(remainder_ranks * (len(next_ranks) + 1) + next_ranks[phrase_idx])
    ]


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of multiple sequences by prefix doubling.

    Equal suffixes share a rank. A rank is the number of smaller suffixes, so a group of ties can be
    refined without updating other ranks.
    """
    unresolved = np.arange(len(symbols))
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - unresolved
    ranks = np.zeros(len(symbols), np.int64)
    keys, prefix_len = _packed_prefixes(symbols, suffix_lengths)
    while len(unresolved):
        order = np.argsort(keys)
        unresolved = unresolved[order]
        is_run_start = arrays.run_start_mask(keys[order])
        old_ranks = ranks[unresolved]
        ranks[unresolved] = (
            old_ranks
            + _run_start_indexes(is_run_start)
            - _run_start_indexes(arrays.run_start_mask(old_ranks))
        )
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        unresolved = unresolved[is_tied & (suffix_lengths[unresolved] >= prefix_len)]
        secondary_ranks = (ranks.take(unresolved + prefix_len, mode="clip") + 1) * (
            suffix_lengths[unresolved] > prefix_len
        )
        keys = ranks[unresolved] * (len(symbols) + 1) + secondary_ranks
        prefix_len *= 2
    return ranks


def _packed_prefixes(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into an int64; return the keys and symbols per key."""
    one_based_symbols = symbols.astype(np.int64) + 1
    bits_per_symbol = int(one_based_symbols.max(initial=1)).bit_length()
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(63 // bits_per_symbol):
        keys <<= bits_per_symbol
        keys |= np.roll(one_based_symbols, -offset) * (suffix_lengths > offset)
    return keys, 63 // bits_per_symbol


def _run_start_indexes(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)
