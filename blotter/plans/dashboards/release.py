"""Counts for public release, with small-cell suppression to protect victims' identities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.fields import select_typed_fields
from blotter.sources.datasets import read_incidents

# Categories are uppercase, so they cannot collide with these labels.
UNKNOWN, POOLED = "unknown", "all others"


def pool_small_counts(incidents: DataFrame, min_count: int = 5) -> DataFrame:
    """Count all reports by year, community area and category, pooling counts below ``min_count``.

    Masking a small count is not enough, since it could be derived from the total. Small categories
    are pooled instead, along with the next smallest if the pool is still below the threshold. The
    number of pooled categories is not disclosed. The pool's count is null if the area's yearly
    total is itself below the threshold. Reports missing a year or area are grouped under null.
    """
    group_keys = ["calendar_year", "community_area"]
    count = F.col("count")
    count_window = Window.partitionBy(*group_keys).orderBy("count", "category")
    preceding_total = F.sum(count).over(count_window) - count
    is_pooled = (count < min_count) | preceding_total.between(1, min_count - 1)
    return (
        select_typed_fields(incidents, optional=[*group_keys, "category"])
        .fillna(UNKNOWN, ["category"])
        .groupBy(*group_keys, "category")
        .count()
        .withColumn(
            "primary_type", F.when(is_pooled, POOLED).otherwise(F.col("category"))
        )
        .groupBy(*group_keys, "primary_type")
        .agg(F.when(F.sum(count) >= min_count, F.sum(count)).alias("count"))
    )


def public_release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts by community area and category, pooled so that none is below five."""
    return pool_small_counts(read_incidents(spark, data_dir))
