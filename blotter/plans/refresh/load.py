"""Load landed CSV files into the raw table."""

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.csv_records import STANDARD_CSV, Dialect, read_reports, scan_csv
from blotter.sources.landing import EXPORT_GLOB, land_files, read_delivery
from blotter.sources.warehouse import (
    read_table,
    replace_table,
    create_scratch_namespace,
)


def load_raw_table(
    spark: SparkSession,
    pattern: str,
    table: str,
    dialect: Dialect = STANDARD_CSV,
    allow_no_files: bool = False,
) -> None:
    """Replace the raw table with the records from all files matching ``pattern``.

    A malformed record or number fails the load and leaves the table unchanged. Timestamps are
    loaded as strings without validation.
    """
    replace_table(
        read_reports(spark, pattern, dialect, allow_no_files=allow_no_files), table
    )


def csv_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export files into one DataFrame of string columns. Fails on malformed lines."""
    landing = land_files(read_delivery(spark, data_dir, EXPORT_GLOB))
    return scan_csv(spark, landing.pattern(EXPORT_GLOB), allow_no_files=True)


def typed_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export files with the declared schema. Fails on malformed records."""
    landing = land_files(read_delivery(spark, data_dir, EXPORT_GLOB))
    return read_reports(spark, landing.pattern(EXPORT_GLOB), allow_no_files=True)


def truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export twice and return the raw table; the second load overwrites the first."""
    landing = land_files(read_delivery(spark, data_dir, EXPORT_GLOB))
    table = f"{create_scratch_namespace(spark)}.raw"
    for _ in range(2):
        load_raw_table(spark, landing.pattern(EXPORT_GLOB), table, allow_no_files=True)
    landing.clear()
    return read_table(spark, table)
