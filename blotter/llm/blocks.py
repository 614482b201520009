"""A corpus stored in blocks, so that multi-pass jobs avoid shuffling its text.

Each task splits its partition into blocks of a few megabytes and writes them to a table bucketed by
block. Later passes shuffle only small messages, which are cogrouped with their target block. Blocks
are split by size alone, so no id, source or group of duplicates can cause skew.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import arrays
from blotter.llm.corpus import text_or_empty
from blotter.session import get_shuffle_partitions
from blotter.storage import UniqueDirectory

_BLOCK_SCHEMA = (
    "block long, row long, doc_id long, text string, n_bytes long, n_spaces long"
)

# A row id packs the partition id, the block index in the partition and the position in the block.
_BLOCK_BITS, _PLACE_BITS = 20, 19


@dataclass(frozen=True)
class Block:
    """The documents of one block, in the same order on every pass."""

    number: int
    rows: np.ndarray
    doc_ids: pa.Array
    texts: pa.Array

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Build a block from its stored rows."""
        ordered = table.sort_by("row")
        doc_ids, texts = (ordered[name].combine_chunks() for name in ("doc_id", "text"))
        return cls(
            ordered["block"][0].as_py(), ordered["row"].to_numpy(), doc_ids, texts
        )


@dataclass(frozen=True)
class BlockedCorpus:
    """Stored documents, each with a unique ``row`` id, and upper bounds on the corpus size."""

    table: DataFrame
    n_bytes: int
    n_words: int

    @classmethod
    def store(cls, docs_df: DataFrame, directory: UniqueDirectory) -> Self:
        """Write ``doc_id`` and ``text`` to a directory, storing null text as an empty string."""
        spark = docs_df.sparkSession
        name = f"blocks_{uuid.uuid4().hex}"
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        texts_df = docs_df.select(F.col("doc_id").cast("long"), text_or_empty())
        blocks_df = texts_df.mapInArrow(_split_into_blocks, _BLOCK_SCHEMA)
        writer = blocks_df.write.bucketBy(
            min(get_shuffle_partitions(spark), max_buckets), "block"
        )
        writer.saveAsTable(
            name, "parquet", path=f"{directory.path}/{name}", compression="zstd"
        )
        table = spark.table(name)
        # Drop only the catalog entry; the resolved DataFrame keeps its bucketing and its files.
        spark.sql(f"DROP TABLE {name}")
        ((n_bytes, n_words),) = table.agg(
            F.sum("n_bytes"), F.sum(F.col("n_spaces") + 1)
        ).collect()
        return cls(
            table.select("block", "row", "doc_id", "text"), n_bytes or 0, n_words or 0
        )

    def scan(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to every block."""
        return self.table.groupBy("block").applyInArrow(
            lambda rows: func(Block.of(rows)), schema
        )

    def deliver(
        self,
        messages_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup on ``block`` and apply ``func`` to every block and its messages, if any."""
        cogrouped = self.table.groupBy("block").cogroup(messages_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, messages: func(Block.of(rows), messages), schema
        )


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch[span]
        for batch in batches
        for span in arrays.slices_by_size(batch["text"])
    )
    for block_id, docs in enumerate(
        blocks, start=TaskContext.get().partitionId() << _BLOCK_BITS
    ):
        data, offsets = arrays.flat_bytes(docs["text"])
        yield pa.record_batch(
            {
                "block": np.full(len(docs), block_id),
                "row": (block_id << _PLACE_BITS) + np.arange(len(docs)),
                "doc_id": docs["doc_id"],
                "text": docs["text"],
                "n_bytes": np.diff(offsets),
                "n_spaces": np.diff(
                    np.searchsorted(np.flatnonzero(data <= 0x20), offsets)
                ),
            }
        )
