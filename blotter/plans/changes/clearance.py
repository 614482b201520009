"""Time-to-arrest survival analysis for open reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.fields import field
from blotter.operators.sequences import with_next_marked_time
from blotter.operators.versions import arrest_events
from blotter.sources.datasets import read_updates
from blotter.storage import materialize


def arrest_curves(messages: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier cumulative arrest rate by category and days since publication.

    A naive rate would treat recent reports as never ending in an arrest. Instead, reports are
    right-censored when they are deleted or the feed ends. The result has one row per category and
    day with at least one arrest.
    """
    published_day = F.unix_date(F.col("published_at").cast("date"))
    ((feed_end_day,),) = messages.agg(F.max(published_day)).collect()
    deletions = messages.filter("id IS NOT NULL AND change_kind = 'delete'")
    events = materialize(
        arrest_events(messages)
        .unionByName(deletions, allowMissingColumns=True)
        .select("update_id", "id", "published_at", "change_kind", field("category"))
        .distinct()
    )
    for name, kind in (("arrested_at", "update"), ("deleted_at", "delete")):
        events = with_next_marked_time(
            events, ["id"], "published_at", F.col("change_kind") == kind
        )
        events = events.withColumnRenamed("next_marked", name)
    closed_at = F.least("arrested_at", "deleted_at")
    last_observed_day = F.coalesce(
        F.unix_date(closed_at.cast("date")), F.lit(feed_end_day)
    )
    days = (last_observed_day - published_day).alias("days")
    arrests = F.count_if(F.col("arrested_at") == closed_at)
    survival_window = Window.partitionBy("primary_type").orderBy("days")
    at_risk_window = Window.partitionBy("primary_type").orderBy(F.desc("days"))
    survival = F.product(1 - F.col("arrests") / F.col("open_reports")).over(
        survival_window
    )
    return (
        events.filter("change_kind = 'insert'")
        .groupBy(F.col("category").alias("primary_type"), days)
        .agg(F.count("*").alias("leaving"), arrests.alias("arrests"))
        .withColumn("open_reports", F.sum("leaving").over(at_risk_window))
        .filter(F.col("arrests") > 0)
        .select(
            "primary_type",
            "days",
            "open_reports",
            "arrests",
            (1 - survival).alias("share"),
        )
    )


def time_to_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative arrest rate of open reports by category and days elapsed."""
    return arrest_curves(read_updates(spark, data_dir))
