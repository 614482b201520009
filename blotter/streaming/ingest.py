"""Append-only streams to Parquet file sinks, whose commit logs provide exactly-once output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.dating import with_dates
from blotter.operators.fields import with_pushdown_barrier
from blotter.schema import DATASET_SCHEMAS, INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.sources.csv_records import STANDARD_CSV, Dialect, parse_records
from blotter.sources.datasets import stream_dataset
from blotter.sources.landing import (
    EXPORT_GLOB,
    original_file_name,
    land_files,
    read_delivery,
)
from blotter.sources.text_files import stream_record_lines
from blotter.storage import UniqueDirectory
from blotter.streaming.running import StreamRun

_CURATED_STATUS = "curated"


def start_file_ingest(
    spark: SparkSession,
    pattern: str,
    sink_dir: str,
    run: StreamRun,
    dialect: Dialect = STANDARD_CSV,
) -> StreamingQuery:
    """Append valid records from incoming CSV files by month, and quarantine invalid ones.

    Both are partitions of one sink, so each file is parsed once and all its lines are committed
    together. Read them with :func:`read_ingested_reports` and :func:`read_quarantined_lines`.
    """
    records = parse_records(
        stream_record_lines(spark, pattern, dialect.header), dialect
    )
    error_col = F.col("fault")
    output_df = with_pushdown_barrier(records, ["fault"]).select(
        *INCIDENT_COLUMNS,
        "file_name",
        F.when(error_col.isNotNull(), F.col("line_text")).alias("raw_line"),
        F.coalesce(error_col, F.lit(_CURATED_STATUS)).alias("status"),
    )
    writer = with_dates(output_df, strict=False).writeStream.partitionBy(
        "status", "month"
    )
    return run.start(writer.format("parquet").option("path", sink_dir))


def read_ingested_reports(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Read the curated records written by :func:`start_file_ingest`."""
    return (
        _read_ingest_sink(spark, sink_dir)
        .filter(F.col("status") == _CURATED_STATUS)
        .drop("raw_line", "status")
    )


def read_quarantined_lines(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Read the lines quarantined by :func:`start_file_ingest`, with their file name and error."""
    invalid_df = _read_ingest_sink(spark, sink_dir).filter(
        F.col("status") != _CURATED_STATUS
    )
    return invalid_df.select("file_name", F.col("status").alias("fault"), "raw_line")


def start_message_log(
    messages: DataFrame, sink_dir: str, run: StreamRun
) -> StreamingQuery:
    """Append deduplicated messages. Duplicates can arrive at any time, so all IDs stay in RocksDB."""
    writer = messages.dropDuplicates(["update_id"]).writeStream.format("parquet")
    return run.start_stateful(
        messages.sparkSession, writer.option("path", sink_dir), on_disk=True
    )


def read_message_log(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Read the log written by :func:`start_message_log`."""
    return spark.read.schema(DATASET_SCHEMAS["incident_updates"]).parquet(sink_dir)


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export and return curated row counts per source file and month."""
    landing_zone = land_files(read_delivery(spark, data_dir, EXPORT_GLOB))
    sink_dir = UniqueDirectory(spark, "ingested").path
    run = StreamRun.from_scratch(spark)
    start_file_ingest(
        spark, landing_zone.pattern(EXPORT_GLOB), sink_dir, run
    ).awaitTermination()
    landing_zone.clear()
    return (
        read_ingested_reports(spark, sink_dir)
        .groupBy("file_name", "month")
        .count()
        .groupBy(original_file_name(F.col("file_name")).alias("file_name"), "month")
        .agg(F.sum("count").alias("count"))
    )


def stream_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and return the deduplicated message log."""
    messages = stream_dataset(spark, data_dir, "incident_updates")
    sink_dir = UniqueDirectory(spark, "message-log").path
    start_message_log(
        messages, sink_dir, StreamRun.from_scratch(spark)
    ).awaitTermination()
    log_df = read_message_log(spark, sink_dir)
    return log_df.select("update_id", "published_at", "change_kind", "id", "updated_on")


def _read_ingest_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    extra_columns_ddl = (
        "new_date date, file_name string, raw_line string, status string, month date"
    )
    sink_df = spark.read.schema(
        f"{INCIDENT_SCHEMA.toDDL()}, {extra_columns_ddl}"
    ).parquet(sink_dir)
    return sink_df.select(
        "new_date", "month", *INCIDENT_COLUMNS, "file_name", "raw_line", "status"
    )
