"""Column expressions for bounded edit distance and segment-based candidate generation."""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.expressions import index_range, bisect_count, let

MAX_EDITS = 30

# Segments are sliced from fixed-width UTF-32, so locating a character does not require a scan.
_BYTES_PER_CHAR = 4


def segment_keys(
    text: Column, max_edits: int, band_width: int, scope: Column
) -> Column:
    """Return a text's ``max_edits + 1`` index keys, followed by its additional probe keys.

    At least one of ``max_edits + 1`` segments is unchanged by ``max_edits`` edits. For segment
    ``i``, at most ``i`` edits come before it and the rest after it (Li, Deng, Wang and Feng, 2011),
    so it is probed at only a few offsets, measured from the nearer end. Texts in the same length
    band are segmented the same way, which avoids a separate set of probes for each length. Keys
    only match within the same ``scope``.
    """

    def hash_segment(layout: Column, index: int, start: Column) -> Column:
        segment = F.substring(layout["letters"], start + 1, layout["width"])
        return F.xxhash64(scope, layout["level"], index * layout["width"], segment)

    return _map_segments(text, max_edits, band_width, hash_segment)


def segment_starts(text: Column, max_edits: int, band_width: int) -> Column:
    """Return the zero-based character offset of the segment for each of :func:`segment_keys`."""
    return _map_segments(
        text,
        max_edits,
        band_width,
        lambda _layout, _index, start: (start / _BYTES_PER_CHAR).cast("int"),
    )


def bigram_parities(text: Column) -> Column:
    """Compute a 64-bit signature where each bigram flips one bit, so an edit flips at most four."""

    def flip_bigram_bit(chars: Column, signature: Column, i: Column) -> Column:
        bit = F.hash(chars[i], chars[i + 1]).bitwiseAND(63)
        return signature.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        )

    return let(
        F.split(text, ""),
        lambda chars: F.aggregate(
            index_range(F.size(chars) - 1),
            F.lit(0).cast("long"),
            lambda acc, i: flip_bigram_bit(chars, acc, i),
        ),
    )


def common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the longest common prefix of two texts, in characters."""
    min_length = F.least(F.length(a), F.length(b))
    return let(
        min_length,
        lambda limit: bisect_count(limit, lambda n: F.left(a, n) == F.left(b, n)),
    )


def within_edit_distance(
    a: Column, b: Column, max_edits: int, row_limit: Column | None = None
) -> Column:
    """Return whether the Levenshtein distance in code points is at most ``max_edits``.

    ``row_limit`` sets a per-row threshold, which must not exceed ``max_edits``.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"the threshold must be from 0 to {MAX_EDITS} edits")

    def strip_prefix_and_reverse(pair: Column) -> Column:
        return let(
            common_prefix_length(pair[0], pair[1]),
            lambda n: F.transform(pair, lambda text: F.reverse(F.substr(text, n + 1))),
        )

    # Stripping a common prefix or suffix, or reversing both texts, does not change the distance.
    trimmed = let(
        let(F.array(a, b), strip_prefix_and_reverse), strip_prefix_and_reverse
    )
    chars = F.transform(trimmed, lambda text: F.array_remove(F.split(text, ""), ""))
    distance = let(chars, lambda pair: _banded_distance(pair[0], pair[1], max_edits))
    return distance <= (max_edits if row_limit is None else row_limit)


def _map_segments(
    text: Column,
    max_edits: int,
    band_width: int,
    func: Callable[[Column, int, Column], Column],
) -> Column:
    """Apply ``func`` to the layout, segment index and byte offset of every probe."""
    probes = [
        (index, shift)
        for shift in sorted(range(-max_edits, max_edits + 1), key=abs)
        for index in range(abs(shift), max_edits + 1 - abs(shift))
    ]

    def get_offset(layout: Column, index: int, shift: int) -> Column:
        from_end = (
            F.length(layout["letters"]) - (max_edits + 1 - index) * layout["width"]
        )
        return (
            index * layout["width"] if 2 * index <= max_edits else from_end
        ) + shift * _BYTES_PER_CHAR

    def map_probes(layout: Column) -> Column:
        return F.array(
            *(func(layout, i, get_offset(layout, i, shift)) for i, shift in probes)
        )

    def map_length_bands(encoded: Column) -> Column:
        def get_band(length_delta: int) -> Column:
            return (
                (F.length(encoded) / _BYTES_PER_CHAR + length_delta) / band_width
            ).cast("int")

        def build_layout(band: Column) -> Column:
            width = (band * band_width / (max_edits + 1)).cast("int") * _BYTES_PER_CHAR
            return F.struct(
                encoded.alias("letters"), band.alias("level"), width.alias("width")
            )

        nearby_bands = F.sequence(
            F.greatest(get_band(-max_edits), F.lit(0)), get_band(max_edits)
        )
        bands = F.array_union(F.array(get_band(0)), nearby_bands)
        return F.flatten(F.transform(F.transform(bands, build_layout), map_probes))

    return let(F.encode(text, "UTF-32"), map_length_bands)


def _banded_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Return the edit distance of two arrays if at most ``max_edits``, otherwise a larger value.

    Uses Myers' bit-parallel recurrence on a band that slides down the diagonal (Hyyrö, 2003).
    Bit ``k`` represents the row ``k - max_edits`` below the diagonal. ``v_pos`` and ``v_neg`` mark
    the vertical deltas, where the distance increases or decreases relative to the row above.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    length_diff = F.size(rows) - F.size(columns)

    def bitwise_nor(x: Column, y: Column) -> Column:
        return x.bitwiseOR(y).bitwiseXOR(band_mask)

    def pack_state(v_pos: Column, v_neg: Column, distance: Column) -> Column:
        return F.array(v_pos, v_neg, distance).cast("array<long>")

    def step(state: Column, i: Column) -> Column:
        v_pos = state[0]
        v_neg = state[1]
        distance = state[2]

        def find_zero_diagonals(match_mask: Column) -> Column:
            carried = (match_mask.bitwiseAND(v_pos) + v_pos).bitwiseXOR(v_pos)
            return carried.bitwiseOR(match_mask).bitwiseOR(v_neg).bitwiseAND(band_mask)

        def advance_column(diag_zero: Column) -> Column:
            h_pos = v_neg.bitwiseOR(bitwise_nor(diag_zero, v_pos))
            h_neg = diag_zero.bitwiseAND(v_pos)
            shifted = F.shiftright(diag_zero, 1)
            cost = 1 - F.getbit(diag_zero, max_edits + length_diff)
            new_v_pos = h_neg.bitwiseOR(bitwise_nor(shifted, h_pos))
            new_v_neg = shifted.bitwiseAND(h_pos)
            return pack_state(new_v_pos, new_v_neg, distance + cost)

        match_bits = (
            F.when(F.get(rows, i + bit - max_edits) == columns[i], 1 << bit)
            .otherwise(0)
            .cast("long")
            for bit in range(2 * max_edits + 1)
        )
        next_state = let(
            let(reduce(add, match_bits), find_zero_diagonals), advance_column
        )
        return F.when(distance > max_edits, state).otherwise(next_state)

    initial = pack_state(
        F.lit(band_mask >> max_edits << max_edits),
        F.lit(0),
        F.greatest(length_diff, F.lit(0)),
    )
    distance = F.aggregate(index_range(F.size(columns)), initial, step)[2]
    return F.when(F.abs(length_diff) <= max_edits, distance).otherwise(
        F.abs(length_diff)
    )
