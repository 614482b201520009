"""Exact order statistics of integers, for groups too large to sort in one task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.bounded import materialize_for_join

_BAND_BITS = 16


def nearest_rank(percent: int) -> Callable[[Column], Column]:
    """Return a function for the nearest-rank percentile position, ``ceil(percent * n / 100)``."""
    return lambda n: F.call_function("div", n * percent + 99, F.lit(100))


def order_statistics(
    histogram: DataFrame,
    key: str,
    value: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each key's total count ``n`` and its values at the named ascending ranks.

    ``histogram`` has one row per key and distinct value, with its ``count``, and is read twice.
    ``positions`` gives each 1-based rank as a function of ``n``. Values are first counted in
    buckets of 65,536 consecutive integers, and only buckets containing a target rank are sorted.
    """
    bucketed = histogram.select(
        F.struct(key).alias("group"),
        value,
        "count",
        F.shiftright(value, _BAND_BITS).alias("band"),
    )
    group_window = Window.partitionBy("group")
    ranks = {name: rank_fn(F.col("n")) for name, rank_fn in positions.items()}

    def covers_rank(rank: Column) -> Column:
        return rank.between(F.col("below") + 1, F.col("below") + F.col("count"))

    target_buckets = (
        bucketed.groupBy("group", "band")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("band")) - F.col("count")
        )
        .withColumn("n", F.sum("count").over(group_window))
        .filter(F.exists(F.array(*ranks.values()), covers_rank))
        .select("group", "band", "n", F.col("below").alias("below_band"))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("group", "band").orderBy(value)
    )
    aggs = [
        F.max(F.when(covers_rank(rank), F.col(value))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        bucketed.join(materialize_for_join(target_buckets), ["group", "band"])
        .withColumn("below", F.col("below_band") + cumulative_count - F.col("count"))
        .groupBy(F.col("group")[key].alias(key))
        .agg(F.max("n").alias("n"), *aggs)
    )
