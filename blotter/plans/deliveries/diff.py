"""Diff a resent delivery against the original delivery of the same years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.bounded import partition_values
from blotter.operators.fields import field
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.csv_records import parse_records
from blotter.sources.landing import (
    EXPORT_GLOB,
    RESEND_GLOB,
    file_year,
    is_record,
    read_delivery,
)


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the added, removed and changed ids, comparing the latest version on each side.

    A single aggregation selects both versions of each id, which takes one shuffle and no join.
    """
    compared_columns = [name for name in INCIDENT_COLUMNS if name != "id"]
    version = F.struct(field("updated_at"), *compared_columns)
    versions = old.select("id", version.alias("old")).unionByName(
        new.select("id", version.alias("new")), allowMissingColumns=True
    )
    before, after = F.col("old"), F.col("new")
    changed_columns = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in compared_columns
    ]
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        versions.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~before.eqNullSafe(after))
        .select(
            "id",
            change_type.alias("change"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )


def diff_deliveries(original_lines: DataFrame, resent_lines: DataFrame) -> DataFrame:
    """Diff the valid records of the original and resent deliveries for the resent file years."""
    years = partition_values(
        resent_lines.withColumn("file_year", file_year()), "file_year"
    )
    return diff_reports(
        _parse_valid_records(original_lines.filter(file_year().isin(years))),
        _parse_valid_records(resent_lines),
    )


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports added, removed or changed by the resend, with their changed columns."""
    return diff_deliveries(
        read_delivery(spark, data_dir, EXPORT_GLOB),
        read_delivery(spark, data_dir, RESEND_GLOB),
    )


def _parse_valid_records(lines: DataFrame) -> DataFrame:
    return parse_records(lines.filter(is_record())).filter(F.col("fault").isNull())
