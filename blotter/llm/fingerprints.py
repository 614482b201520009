"""Document fingerprints by one-permutation MinHash, with built-in functions only.

Each word shingle is hashed once. The hash's high bits pick a bin, and a bin keeps its smallest hash
(Li, Owen and Zhang, 2012). An empty bin copies the first filled bin on a random sequence of its own
(optimal densification: Shrivastava, 2017). Only a few low-order bits of each bin are stored, and
the likeness of two fingerprints is corrected for bits that agree by chance (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.expressions import index_range, let

_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """A fingerprint format. The default takes 128 bytes and errs by about 0.03 in likeness."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bins < 64 or self.bins.bit_count() != 1:
            raise ValueError("bins must be a power of two, 64 at least")
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and a shingle needs a word"
            )

    def fingerprint(self, text: Column) -> Column:
        """A text's packed fingerprint, an array of longs. Case and spacing do not matter.

        A text with fewer words than a shingle has is one shingle. So all null, empty and blank
        texts share a fingerprint, which is unlike any other.
        """
        spaced = F.lower(F.coalesce(text, F.lit("")))
        words = F.array_remove(F.split(spaced, r"[\x20\x09-\x0D]"), "")
        hashes = F.sort_array(let(words, self._shingle_hashes))
        return let(let(let(hashes, self._bin_minima), self._densified), self._packed)

    def likeness(self, a: Column, b: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingles from their fingerprints."""
        lowest_bits = F.lit(sum(1 << shift for shift in range(0, 63, self.bits)))

        def unequal_bins(x: Column, y: Column) -> Column:
            if self.bits == 1:
                return F.bit_count(x.bitwiseXOR(y))
            shifted = (
                F.shiftrightunsigned(x.bitwiseXOR(y), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda p, q: p.bitwiseOR(q), shifted).bitwiseAND(lowest_bits)
            )

        unequal = F.aggregate(
            F.zip_with(a, b, unequal_bins), F.lit(0), lambda x, y: x + y
        )
        chance = 2.0**-self.bits
        return F.greatest(1 - unequal / (self.bins * (1 - chance)), unequal * 0.0)

    def _shingle_hashes(self, words: Column) -> Column:
        count = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        return F.transform(
            F.sequence(F.lit(1), count),
            lambda start: F.xxhash64(F.slice(words, start, self.shingle_words)),
        )

    def _bin(self, value: Column) -> Column:
        return (F.shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _bin_minima(self, ascending: Column) -> Column:
        return F.filter(
            ascending,
            lambda value, at: ~self._bin(value).eqNullSafe(
                self._bin(F.get(ascending, at - 1))
            ),
        )

    def _densified(self, minima: Column) -> Column:
        """A value for every bin, salted with the bin so that copies collide independently."""

        def after_gap(value: Column, at: Column) -> Column:
            before = F.coalesce(self._bin(F.get(minima, at - 1)), F.lit(-1))
            gap = F.array_repeat(
                F.lit(None).cast("long"), self._bin(value) - before - 1
            )
            return F.concat(gap, F.array(value))

        def value_of(number: Column, sparse: Column) -> Column:
            probes = (
                F.xxhash64(number, F.lit(attempt)).bitwiseAND(self.bins - 1).cast("int")
                for attempt in range(_DIRECT_PROBES)
            )
            # Further probes would visit the bins in a random order. Ranking the few filled bins
            # in such an order finds the first hit without a loop of unknown length.
            ranked = F.transform(
                minima, lambda low: F.array(F.xxhash64(self._bin(low), number), low)
            )
            tried = (F.get(sparse, place) for place in (number, *probes))
            return F.xxhash64(number, F.coalesce(*tried, F.array_min(ranked)[1]))

        return let(
            F.flatten(F.transform(minima, after_gap)),
            lambda sparse: F.transform(
                index_range(F.lit(self.bins)), lambda n: value_of(n, sparse)
            ),
        )

    def _packed(self, values: Column) -> Column:
        per_long = 64 // self.bits
        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(per_long)),
            lambda start: F.aggregate(
                F.slice(values, start, per_long),
                F.lit(0).cast("long"),
                lambda packed, value: F.shiftleft(packed, self.bits).bitwiseOR(
                    value.bitwiseAND(2**self.bits - 1)
                ),
            ),
        )


def fingerprint_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add the ``fingerprint`` of each whole ``text``; null counts as empty. Nothing is shuffled.

    Every row gets its own, whatever its id; other columns stay, and one of that name is replaced.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint(F.col("text")))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    digits = F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0"))
    return F.lower(F.array_join(digits, ""))
