"""Frequency ranking within groups, with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.storage import materialize_with_metrics


def most_frequent(value: Column, count_col: str = "count") -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by smallest value."""
    sort_key = F.struct((-F.col(count_col)).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def top_n_per_key(
    counts: DataFrame, key: str, tiebreakers: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key by ``count``, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so no task gathers a whole large group.
    """
    window = Window.partitionBy(key).orderBy(F.desc("count"), *tiebreakers)
    return counts.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= limit
    )


def heavy_hitters(df: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find value combinations in more than ``1 / one_in`` of rows, without counting all others.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must also
    exceed the threshold, and fewer than ``one_in`` buckets can, so the second pass counts only the
    rows in those buckets.
    """
    keys = df.columns
    df = df.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(64 * one_in)))
    buckets, metrics = materialize_with_metrics(
        df.groupBy("bucket").count(), rows=F.sum("count")
    )
    is_heavy = F.col("count") > (metrics["rows"] or 0) // one_in
    heavy_buckets = F.broadcast(buckets.filter(is_heavy))
    return (
        df.join(heavy_buckets, "bucket", "left_semi")
        .groupBy(*keys)
        .count()
        .filter(is_heavy)
    )
