"""Pre-load validation of landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.fields import with_pushdown_barrier
from blotter.sources.csv_records import ERROR_TYPES, parse_records
from blotter.sources.landing import ALL_CSV_GLOB, is_record, read_delivery


def audit_files(lines: DataFrame) -> DataFrame:
    """Count records and errors per file, including header-only files."""
    parse_results = parse_records(lines).select(
        "file_name",
        "line_no",
        is_record().alias("is_record"),
        F.when(is_record(), F.col("fault")).alias("fault"),
    )
    error_type = F.col("fault")
    return (
        with_pushdown_barrier(parse_results, ["fault"])
        .groupBy("file_name")
        .agg(
            F.count_if("is_record").alias("records"),
            *(F.count_if(error_type == name).alias(name) for name in ERROR_TYPES),
            F.min(F.when(error_type.isNotNull(), F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
        .withColumn("loadable", F.col("first_bad_line").isNull())
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landing CSVs would fail the daily job, with error counts and first bad line."""
    return audit_files(read_delivery(spark, data_dir, ALL_CSV_GLOB))
