"""Report revisions: status history, count restatements and reclassifications."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.text import flag
from blotter.functions.times import month_start, parse_day
from blotter.operators.fields import field
from blotter.operators.sequences import collapse_runs
from blotter.operators.versions import union_versions, version_sort_key
from blotter.sources.datasets import read_incidents, read_updates
from blotter.sources.warehouse import write_and_read_back


def status_periods(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history of category and arrest flag. A delete closes the current period."""
    latest_version = F.max(version_sort_key(["primary_type", "arrest"]))
    status = F.struct(
        "winner.primary_type", flag(F.col("winner.arrest")).alias("arrest")
    )
    state = F.struct(F.when(~F.col("winner.deleted"), status).alias("status"))
    states = (
        versions.filter(F.col("updated_at").isNotNull())
        .groupBy("id", "updated_at")
        .agg(latest_version.alias("winner"))
        .select("id", F.col("updated_at").alias("valid_from"), state.alias("state"))
    )
    return (
        collapse_runs(states, ["id"], "valid_from", "state")
        .filter(F.col("state.status").isNotNull())
        .select("id", "valid_from", F.col("until").alias("valid_to"), "state.status.*")
    )


def restated_months(
    incidents: DataFrame, messages: DataFrame, cut_off: date
) -> DataFrame:
    """Compare monthly report counts as of the start of ``cut_off`` with current counts."""
    is_before_cut_off = F.col("published_at").cast("date") < F.lit(cut_off)
    versions = union_versions(
        incidents.withColumn("known_then", F.lit(True)),
        messages.withColumn("known_then", is_before_cut_off),
    )
    sort_key = version_sort_key(["date_text"])
    latest_versions = versions.groupBy("id").agg(
        F.max(F.when(F.col("known_then"), sort_key)).alias("then"),
        F.max(sort_key).alias("now"),
    )
    unpivoted = F.stack(F.lit(2), "then", F.lit(False), "now", F.lit(True))
    return (
        latest_versions.select(unpivoted.alias("winner", "is_now"))
        .filter(~F.col("winner.deleted"))
        .groupBy(month_start(parse_day(F.col("winner.date_text"))).alias("month"))
        .agg(
            F.count_if(~F.col("is_now")).alias("count_then"),
            F.count_if("is_now").alias("count_now"),
        )
        .withColumn("difference", F.col("count_now") - F.col("count_then"))
    )


def category_flows(versions: DataFrame) -> DataFrame:
    """Count reports by first and last category, with each pair's share of the first category."""
    category_version = F.struct("updated_at", field("category"))
    return (
        versions.filter(~F.col("deleted"))
        .dropna(subset=["updated_at", "primary_type"])
        .select("id", category_version.alias("step"))
        .groupBy("id")
        .agg(
            F.min("step").category.alias("from_type"),
            F.max("step").category.alias("to_type"),
        )
        .groupBy("from_type", "to_type")
        .agg(F.count("*").alias("reports"))
        .withColumn(
            "share",
            F.col("reports") / F.sum("reports").over(Window.partitionBy("from_type")),
        )
    )


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity periods of each report's category and arrest flag."""
    versions = union_versions(
        read_incidents(spark, data_dir), read_updates(spark, data_dir)
    )
    return write_and_read_back(status_periods(versions), "history")


def monthly_count_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly totals as of mid-2023 with the totals restated by later messages."""
    return restated_months(
        read_incidents(spark, data_dir),
        read_updates(spark, data_dir),
        cut_off=date(2023, 7, 1),
    )


def reclassification_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category transitions between the first and last version of each report."""
    versions = union_versions(
        read_incidents(spark, data_dir), read_updates(spark, data_dir)
    )
    return category_flows(versions)
