"""Rebalance rows by a low-cardinality key at a fraction of the usual shuffle size.

A shuffle serializes rows individually, which takes several times their size in a table. Here each
task encodes the rows that share a key as a *pack*, a small Parquet file in a binary column.
Spark rebalances the packs as it would the rows, so the input does not need to be sorted.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this size, packs hold too few rows to offset the header and Python worker overhead.
PACKED_FROM_BYTES = 16 * 1024 * 1024

_BUFFER_BYTES = 64 * 1024 * 1024
_PACK_ROWS = 20_000
_COMPRESSION_RATIO = 4
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# These round-trip through a pack with the same type and value.
_PACKABLE_TYPES = {
    "boolean",
    "int",
    "bigint",
    "double",
    "string",
    "date",
    "timestamp_ntz",
}


def should_pack(rows: DataFrame) -> bool:
    """Return whether all columns are packable and the plan's size estimate meets the threshold."""
    if any(dtype not in _PACKABLE_TYPES for _, dtype in rows.dtypes):
        return False
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        >= PACKED_FROM_BYTES
    )


def get_packed_shuffle_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that give each task about as many rows to sort as an unpacked shuffle."""
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        _ADVISORY_PARTITION_SIZE_KEY: str(
            max(
                1,
                as_bytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY))
                // _COMPRESSION_RATIO,
            )
        )
    }


def rebalance_packed(rows: DataFrame, key: str) -> DataFrame:
    """Rebalance rows by ``key`` using a packed shuffle. Skewed keys may span several partitions."""
    key_index = [name.lower() for name in rows.columns].index(key.lower())
    schema = f"key {rows.dtypes[key_index][1]}, pack binary"
    packs = rows.mapInArrow(lambda batches: _pack_batches(batches, key_index), schema)
    return packs.hint("rebalance", "key").mapInArrow(_unpack_batches, rows.schema)


def _pack_batches(
    batches: Iterable[pa.RecordBatch], place: int
) -> Iterator[pa.RecordBatch]:
    for table in _buffer_batches(batches):
        keys = table.column(place).combine_chunks()
        codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        pack_indices = [
            group[start : start + _PACK_ROWS]
            for group in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1)
            for start in range(0, len(group), _PACK_ROWS)
        ]
        packs = pa.array(
            (_to_parquet_bytes(table.take(idx)) for idx in pack_indices), pa.binary()
        )
        yield pa.record_batch(
            {"key": keys.take([idx[0] for idx in pack_indices]), "pack": packs}
        )


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into Arrow tables of bounded size, regardless of the task's input size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield table
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer).combine_chunks()


def _to_parquet_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    # A pack is read once in full, and is too small to benefit much from dictionary encoding.
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(table, sink, compression="zstd", **write_options)
    return sink.getvalue().to_pybytes()


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack in batch["pack"]:
            yield from pq.ParquetFile(pack.as_buffer()).read(
                use_threads=False
            ).to_batches()
