"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) over a whole corpus.

A fixed-size sketch saturates as the corpus grows, until every item looks like a duplicate. This
sketch scales with the corpus, so it is never collected or broadcast. Each block builds a sparse
partial sketch, partitioned by shard. Each shard merges its partial sketches and returns the count
estimates for each block's items. About five bytes are shuffled per item.

All of an item's counters are in one bucket of one shard, so a 32-bit address identifies them: 20
bits for the bucket, plus 3 bits for each of the sketch's 4 rows to select one of 8 counters.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from blotter.llm import arrays
from blotter.llm.blocks import Block, BlockedCorpus
from blotter.session import get_shuffle_partitions

_ROWS, _COUNTER_BITS, _LINE_BITS = 4, 3, 20
_MAX_COUNT = np.iinfo(np.uint16).max

# At two items per bucket, about 1% of unique items are falsely reported as duplicates.
ITEMS_PER_SHARD = 2 << _LINE_BITS


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch layout for 64-bit hashes. Estimates never undercount, but saturate at 65,535."""

    shards: int

    @classmethod
    def sized_for(cls, n_items: int) -> Self:
        """Create a sketch with enough shards for ``n_items`` items."""
        return cls(2 + n_items // ITEMS_PER_SHARD)

    def estimates(self, hashes: np.ndarray, shard_estimates: pa.Table) -> np.ndarray:
        """Return the estimated corpus-wide count of each hash in a block's partial sketch."""
        counts = shard_estimates.sort_by("shard")["counts"].combine_chunks()
        _, inverse = np.unique(self._keys(hashes), return_inverse=True)
        return arrays.from_binary_array(counts, np.uint16)[0][inverse]

    def parts(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build a block's partial sketch, with one row of addresses and counts per shard."""
        keys, counts = np.unique(self._keys(hashes), return_counts=True)
        shards, offsets = arrays.find_runs((keys >> np.uint64(32)).astype(np.int64))
        return pa.table(
            {
                "shard": shards,
                "block": np.full(len(shards), block_id),
                "addresses": arrays.to_binary_array(keys.astype(np.uint32), offsets),
                "counts": arrays.to_binary_array(
                    counts.clip(0, _MAX_COUNT).astype(np.uint16), offsets
                ),
            }
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to keys with the shard in the high 32 bits and the address in the low 32."""
        return (arrays.mix64(hashes) >> np.uint64(4)) % np.uint64(self.shards << 32)


def estimate_block_counts(
    sketch: CountMinSketch,
    corpus: BlockedCorpus,
    get_hashes: Callable[[Block], np.ndarray],
) -> DataFrame:
    """Sketch each block's hashes, merge the sketches, and return estimates by shard and block."""
    parts = corpus.scan(
        lambda block: sketch.parts(block.number, get_hashes(block)),
        "shard long, block long, addresses binary, counts binary",
    )
    return group_by_shard(sketch, parts).applyInArrow(
        _merge_sketches, "shard int, block long, counts binary"
    )


def group_by_shard(sketch: CountMinSketch, parts: DataFrame) -> GroupedData:
    """Group rows by ``shard``. Shards are equal in size, so they are partitioned round-robin."""
    n_partitions = min(sketch.shards, 2 * get_shuffle_partitions(parts.sparkSession))
    parts_df = parts.withColumn("shard", F.col("shard").cast("int"))
    return parts_df.repartitionById(n_partitions, "shard").groupBy("shard")


def _merge_sketches(parts: pa.Table) -> pa.Table:
    addresses, offsets = arrays.from_binary_array(
        parts["addresses"].combine_chunks(), np.uint32
    )
    counts, _ = arrays.from_binary_array(parts["counts"].combine_chunks(), np.uint16)
    bucket_starts = addresses >> (32 - _LINE_BITS) << _COUNTER_BITS
    # float32 is exact well beyond the maximum estimate and cannot wrap around.
    counts = counts.astype(np.float32)
    estimates = np.full(len(addresses), _MAX_COUNT, np.float32)
    counters = np.empty(1 << (_LINE_BITS + _COUNTER_BITS), np.float32)
    for row in range(_ROWS):
        cells = bucket_starts + (addresses >> row * _COUNTER_BITS) % (
            1 << _COUNTER_BITS
        )
        counters[cells] = 0
        np.add.at(counters, cells, counts)
        np.minimum(estimates, counters[cells], out=estimates)
    packed_estimates = arrays.to_binary_array(estimates.astype(np.uint16), offsets)
    return parts.select(["shard", "block"]).append_column("counts", packed_estimates)
