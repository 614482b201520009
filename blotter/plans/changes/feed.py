"""Data quality metrics for the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import month_start
from blotter.operators.bounded import materialize_for_join
from blotter.operators.fields import field
from blotter.sources.datasets import read_incidents, read_updates
from blotter.storage import materialize


def audit_feed(incidents: DataFrame, messages: DataFrame) -> DataFrame:
    """Count messages and data quality issues by publication month and change kind.

    ``orphans`` reference an id found in neither the export nor an insert message. ``outdated``
    messages are superseded by the exported row because their update time is older, missing or
    unparseable.
    """
    messages = materialize(
        messages.groupBy("update_id", "published_at", "change_kind", "id", "updated_on")
        .agg(F.count("*").alias("deliveries"))
        .withColumn("updated_at", field("updated_at"))
    )
    referenced_ids = materialize_for_join(messages.select("id").distinct())
    exported = incidents.join(referenced_ids, "id", "left_semi").select(
        "id", field("updated_at")
    )
    inserted_ids = messages.filter(F.col("change_kind") == "insert").select("id")
    known_reports = (
        exported.unionByName(inserted_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max("updated_at").alias("exported_at"), F.lit(True).alias("is_known"))
    )
    has_id = F.col("id").isNotNull()
    updated_at = F.col("updated_at")
    exported_at = F.col("exported_at")
    is_stale = exported_at.isNotNull() & (
        updated_at.isNull() | (updated_at < exported_at)
    )
    return (
        messages.join(materialize_for_join(known_reports), "id", "left")
        .groupBy(
            month_start(F.col("published_at").cast("date")).alias("month"),
            "change_kind",
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.col("deliveries") - 1).alias("redeliveries"),
            F.count_if(~has_id).alias("without_id"),
            F.count_if(updated_at.isNull()).alias("without_edit_time"),
            F.count_if(has_id & F.col("is_known").isNull()).alias("orphans"),
            F.count_if(is_stale).alias("outdated"),
        )
    )


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of duplicate, invalid, orphaned and stale change messages."""
    return audit_feed(read_incidents(spark, data_dir), read_updates(spark, data_dir))
