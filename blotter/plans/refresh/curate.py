"""The curated table: incidents with date columns, partitioned by month, clustered by category."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import month_start
from blotter.operators.dating import with_dates
from blotter.operators.fields import field
from blotter.plans.refresh.tables import register_raw_table
from blotter.sources.catalog import qualified_name
from blotter.sources.datasets import read_incidents
from blotter.sources.warehouse import (
    CURATED_LAYOUT,
    TableLayout,
    read_table,
    replace_table,
    create_scratch_namespace,
    stage_table,
    write_and_read_back,
)


def build_curated_tables(
    spark: SparkSession,
    namespace: str,
    raw_table: str,
    dated_table: str,
    curated_table: str,
) -> None:
    """Rebuild the dated and curated tables from ``namespace.raw_table``.

    Both are staged before either is published, so an invalid timestamp leaves both unchanged.
    """
    raw_df = read_table(spark, qualified_name(namespace, raw_table))
    staged_dated = stage_table(with_dates(raw_df), dated_table)
    staged_curated = stage_table(staged_dated.read(), curated_table, CURATED_LAYOUT)
    staged_dated.publish(dated_table)
    staged_curated.publish(curated_table)


def read_slice(
    spark: SparkSession,
    table: str,
    start_date: date,
    end_date: date,
    categories: Sequence[str],
) -> DataFrame:
    """Read curated rows for the given categories and inclusive date range.

    The month filter enables partition pruning. Within each partition, clustering lets the
    category filter skip pages that only contain other categories.
    """
    return read_table(spark, table).filter(
        F.col("month").between(start_date.replace(day=1), end_date)
        & F.col("new_date").between(start_date, end_date)
        & F.col("primary_type").isin(list(categories))
    )


def cast_incident_columns(incidents: DataFrame) -> DataFrame:
    """Cast timestamps, flags, area codes and coordinates; unparseable values become null."""
    return incidents.withColumn("occurred_at", field("occurred_at")).select(
        "id",
        "case_number",
        "occurred_at",
        field("updated_at"),
        month_start(F.col("occurred_at").cast("date")).alias("month"),
        "block",
        field("iucr"),
        "primary_type",
        "description",
        "location_description",
        *map(
            field, ["arrest", "domestic", "beat", "district", "ward", "community_area"]
        ),
        "fbi_code",
        field("x"),
        field("y"),
        "incident_year",
        "latitude",
        "longitude",
    )


def curate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table from the raw table and return it. Fails on invalid timestamps."""
    namespace = create_scratch_namespace(spark)
    register_raw_table(spark, data_dir, f"{namespace}.raw")
    build_curated_tables(
        spark, namespace, "raw", f"{namespace}.dated", f"{namespace}.curated"
    )
    return read_table(spark, f"{namespace}.curated")


def curated_slice_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read three years of curated burglaries and robberies using partition pruning."""
    table = f"{create_scratch_namespace(spark)}.curated"
    replace_table(
        with_dates(read_incidents(spark, data_dir), strict=False), table, CURATED_LAYOUT
    )
    df = read_slice(
        spark, table, date(2019, 3, 15), date(2022, 3, 14), ["BURGLARY", "ROBBERY"]
    )
    return df.select(
        "new_date", "id", "case_number", "primary_type", "block", "description"
    )


def typed_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incidents with typed columns in the curated layout and read them back."""
    return write_and_read_back(
        cast_incident_columns(read_incidents(spark, data_dir)), "typed", CURATED_LAYOUT
    )


def month_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incidents partitioned by month and return each partition's row count and date range."""
    dated_df = with_dates(read_incidents(spark, data_dir))
    stored_df = write_and_read_back(
        dated_df, "monthly", TableLayout(partition_by="month")
    )
    return stored_df.groupBy("month").agg(
        F.count("*").alias("count"),
        F.min("new_date").alias("first_day"),
        F.max("new_date").alias("last_day"),
    )


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incidents partitioned by month and sorted by category, then count rows per cluster."""
    stored_df = write_and_read_back(
        with_dates(read_incidents(spark, data_dir)), "clustered", CURATED_LAYOUT
    )
    return stored_df.groupBy("month", "primary_type").count()
