"""Compact the small files left by frequent appends to a table partitioned by month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.batches import publication_batches
from blotter.operators.bounded import partition_values
from blotter.operators.dating import with_dates
from blotter.operators.versions import distinct_inserts
from blotter.sources.datasets import read_updates
from blotter.sources.warehouse import (
    CURATED_LAYOUT,
    append_rows,
    create_empty_table,
    read_table,
    replace_partitions,
    create_scratch_namespace,
)

SMALL_FILE_BYTES = 8 * 1024 * 1024


def find_fragmented_months(
    spark: SparkSession, table: str, small_file_bytes: int
) -> list[date | None]:
    """Return the month partitions with multiple small files, reading only small files' footers."""
    small_file_rows = read_table(spark, table).filter(
        F.col("_metadata.file_size") < small_file_bytes
    )
    file_counts = small_file_rows.groupBy("month").agg(
        F.count_distinct("_metadata.file_name").alias("files")
    )
    return partition_values(file_counts.filter("files > 1"), "month")


def compact_table(
    spark: SparkSession, table: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> list[date | None]:
    """Rewrite fragmented partitions, clustered by category, and return the compacted months.

    The new files replace the old ones atomically once all are written, so an interruption cannot
    lose or duplicate rows.
    """
    months = find_fragmented_months(spark, table, small_file_bytes)
    if months:
        rows = read_table(spark, table).filter(CURATED_LAYOUT.holding(months))
        replace_partitions(rows, table, CURATED_LAYOUT, months)
    return months


def compact_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append change feed inserts in monthly batches, compact the table and return its rows."""
    table = f"{create_scratch_namespace(spark)}.curated"
    reports = with_dates(distinct_inserts(read_updates(spark, data_dir)), strict=False)
    create_empty_table(spark, table, reports.schema, CURATED_LAYOUT)
    for batch in publication_batches(reports, "month"):
        append_rows(batch, table, CURATED_LAYOUT)
    compact_table(spark, table)
    compacted = read_table(spark, table)
    return compacted.select("update_id", "month", "id", "case_number", "primary_type")
