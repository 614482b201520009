"""Audits for timestamp artifacts caused by data entry and bulk updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.fields import select_typed_fields
from blotter.operators.ranking import heavy_hitters
from blotter.sources.datasets import read_incidents


def measure_time_heaping(incidents: DataFrame) -> DataFrame:
    """Compute the share of incidents recorded at common placeholder times, per category.

    With exact timestamps, about 1 in 1,440 incidents would fall in the minute after midnight,
    1 in 60 on the hour and 1 in 30 on the first of the month.
    """
    is_on_the_hour = F.minute("occurred_at") == 0

    def share_where(condition: Column) -> Column:
        return F.avg(condition.cast("int"))

    return (
        select_typed_fields(incidents, ["occurred_at"], ["category"])
        .groupBy(F.col("category").alias("primary_type"))
        .agg(
            F.count("*").alias("count"),
            share_where(is_on_the_hour & (F.hour("occurred_at") == 0)).alias(
                "at_midnight"
            ),
            share_where(is_on_the_hour).alias("on_the_hour"),
            share_where(F.dayofmonth("occurred_at") == 1).alias("on_the_first"),
        )
    )


def detect_bulk_edits(incidents: DataFrame, k: int = 100) -> DataFrame:
    """Return ``updated_at`` values (to the second) shared by more than ``1/k`` of updated rows."""
    return heavy_hitters(select_typed_fields(incidents, ["updated_at"]), k)


def time_heaping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each category for placeholder times, which distort hourly and daily metrics."""
    return measure_time_heaping(read_incidents(spark, data_dir))


def bulk_edit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upstream bulk updates, whose timestamps are not meaningful for individual incidents."""
    return detect_bulk_edits(read_incidents(spark, data_dir))
