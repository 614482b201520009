"""Size guards for broadcast joins and for collecting to the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from blotter.storage import materialize

BROADCAST_BYTES = 64 * 1024 * 1024

# Four-digit years bound the row count of any table with a daily or roughly monthly grain.
CALENDAR_DAYS = 10_000 * 366
CALENDAR_MONTHS = CALENDAR_DAYS // 28

_SLOT_BYTES = 8
_HASH_ENTRY_BYTES = 24
# Bloom filter size in 64-bit words. At two longs per row, it stays under BROADCAST_BYTES.
_SIEVE_WORDS = 2**20


class TooManyRowsError(ValueError):
    """Raised when a DataFrame collected to the driver exceeds its row limit."""


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if the input fits the size limit, otherwise a sort-merge join.

    The input is scanned to estimate its size, so it must be cheap to read. Without a hint, the
    planner cannot tell how small an aggregate is and would shuffle the large side first.
    In the sort-merge case, adaptive query execution handles skewed keys.
    """
    return rows.hint("broadcast" if _fits_broadcast(rows) else "merge")


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize an expensive input so :func:`broadcast_if_small` does not compute it twice."""
    return broadcast_if_small(materialize(rows))


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into definite non-matches and candidate matches.

    ``keys`` is broadcast as a fixed-size Bloom filter of 67 million bits. Each million keys adds up
    to 1.5% to the false positive rate, so the candidates still need an exact check.
    """
    bit_index = F.pmod(F.xxhash64(key), F.lit(64 * _SIEVE_WORDS))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    cast_keys = keys.select(F.col(key).cast(rows.schema[key].dataType))
    bitmap = cast_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    bitmap = F.broadcast(materialize(bitmap))
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(bitmap, may_match, "left_anti"), rows.join(
        bitmap, may_match, "left_semi"
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Anti join on ``key``, shuffling only Bloom filter matches if ``keys`` cannot be broadcast."""
    keys = keys.select(key)
    if _fits_broadcast(keys):
        return rows.join(F.broadcast(keys), key, "left_anti")
    unmatched, candidates = split_by_bloom_filter(rows, keys, key)
    return candidates.join(keys.hint("merge"), key, "left_anti").unionByName(unmatched)


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising an error instead of truncating if it exceeds ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooManyRowsError(f"more than {limit} {description}")
    return collected


def partition_values(rows: DataFrame, column: str) -> list:
    """Return the distinct values of a calendar column to identify the partitions a job touches."""
    distinct = collect_at_most(
        rows.select(column).distinct(), CALENDAR_MONTHS, f"{column} values"
    )
    return [value for (value,) in distinct]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it launches no tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _fits_broadcast(rows: DataFrame) -> bool:
    row_bytes = sum(
        _stored_bytes(rows[field.name], field.dataType) for field in rows.schema
    )
    ((total_bytes,),) = rows.agg(F.sum(row_bytes + _HASH_ENTRY_BYTES)).collect()
    return (total_bytes or 0) <= BROADCAST_BYTES


def _stored_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            _stored_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda total, item: total + _stored_bytes(item, kind.elementType),
        )
    else:
        return F.lit(_SLOT_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + _SLOT_BYTES
