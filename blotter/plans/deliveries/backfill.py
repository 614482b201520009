"""Backfill individual years of the curated table from a resent delivery."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.bounded import partition_values
from blotter.operators.dating import with_dates
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.csv_records import parse_records
from blotter.sources.landing import (
    EXPORT_GLOB,
    RESEND_GLOB,
    file_year,
    is_record,
    file_name_matches,
    read_delivery,
)
from blotter.sources.warehouse import (
    CURATED_LAYOUT,
    TableLayout,
    read_table,
    replace_partitions,
    replace_table,
    create_scratch_namespace,
)
from blotter.storage import materialize

_FILE_YEAR_LAYOUT = TableLayout("file_year")


def load_delivery(lines: DataFrame, curated_table: str, quarantine_table: str) -> None:
    """Overwrite the curated and quarantine tables from a delivery, keeping source file lineage."""
    records = parse_delivery_records(lines)
    replace_table(_get_invalid_records(records), quarantine_table, _FILE_YEAR_LAYOUT)
    replace_table(curate_valid_records(records), curated_table, CURATED_LAYOUT)


def backfill_years(
    resent_lines: DataFrame, curated_table: str, quarantine_table: str
) -> None:
    """Replace all rows of each resent file year with the resent records.

    A year's files may contain reports of any date, so the months to rewrite are derived from the
    data. Partitions with no deleted or inserted rows are not rewritten.
    """
    resent_lines = resent_lines.filter(file_year().isNotNull())
    years = partition_values(
        resent_lines.withColumn("file_year", file_year()), "file_year"
    )
    if not years:
        return
    records = materialize(parse_delivery_records(resent_lines))
    replace_partitions(
        _get_invalid_records(records), quarantine_table, _FILE_YEAR_LAYOUT, years
    )
    replace_file_years(curate_valid_records(records), curated_table, years)


def is_in_file_years(years: Collection[int | None]) -> Column:
    """Return a predicate for rows from the given file years; ``None`` matches a null year."""
    return F.coalesce(_FILE_YEAR_LAYOUT.holding(years), F.lit(False))


def replace_file_years(
    incoming: DataFrame, curated_table: str, years: Collection[int | None]
) -> None:
    """Atomically replace the rows of the given file years with the incoming rows."""
    existing = read_table(incoming.sparkSession, curated_table)
    is_replaced = is_in_file_years(years)
    months = partition_values(
        existing.filter(is_replaced).unionByName(incoming), "month"
    )
    retained = existing.filter(CURATED_LAYOUT.holding(months)).filter(~is_replaced)
    replace_partitions(
        retained.unionByName(incoming), curated_table, CURATED_LAYOUT, months
    )


def backfill_resent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill and return total and resent row counts per month and category."""
    namespace = create_scratch_namespace(spark)
    curated_table = f"{namespace}.curated"
    quarantine_table = f"{namespace}.quarantine"
    load_delivery(
        read_delivery(spark, data_dir, EXPORT_GLOB), curated_table, quarantine_table
    )
    backfill_years(
        read_delivery(spark, data_dir, RESEND_GLOB), curated_table, quarantine_table
    )
    return (
        read_table(spark, curated_table)
        .groupBy("month", "primary_type")
        .agg(
            F.count("*").alias("count"),
            F.count_if(file_name_matches(RESEND_GLOB)).alias("resent"),
        )
    )


def parse_delivery_records(lines: DataFrame) -> DataFrame:
    """Parse delivered lines into records with a ``file_year`` and a ``fault`` (null if valid)."""
    return parse_records(lines.filter(is_record())).withColumn("file_year", file_year())


def curate_valid_records(records: DataFrame) -> DataFrame:
    """Convert valid records to curated rows with source file lineage."""
    valid = records.filter(F.col("fault").isNull())
    return with_dates(
        valid.select(*INCIDENT_COLUMNS, "file_name", "file_year"), strict=False
    )


def _get_invalid_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("fault").isNotNull()).select(
        "file_name",
        "line_no",
        "fault",
        F.col("line_text").alias("raw_line"),
        "file_year",
    )
