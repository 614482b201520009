"""Streaming counts, with one aggregation state entry per category, day, or district and day.

Each micro-batch publishes the complete counts, so replaying a batch after a failure is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.fields import select_typed_fields
from blotter.operators.offenses import with_offense_attributes
from blotter.operators.series import explode_steps
from blotter.plans.refresh.marts import MartTables
from blotter.sources.datasets import read_dataset, stream_dataset
from blotter.sources.warehouse import (
    ensure_table,
    read_table,
    replace_table,
    create_scratch_namespace,
)
from blotter.streaming.running import StreamRun


def start_mart_counts(
    reports: DataFrame, marts: MartTables, run: StreamRun
) -> StreamingQuery:
    """Start a query that maintains both count marts from a stream of reports."""
    spark = reports.sparkSession
    category_col = F.col("primary_type")
    date_col = F.col("new_date")
    null_col = F.lit(None)
    stacked_keys = F.stack(
        F.lit(2),
        F.lit("primary_type"),
        category_col,
        null_col,
        F.lit("new_date"),
        null_col,
        date_col,
    )
    counts = (
        select_typed_fields(reports, optional=["primary_type", "new_date"])
        .select(stacked_keys.alias("key", "primary_type", "new_date"))
        .groupBy("key", "primary_type", "new_date")
        .count()
    )

    def publish_marts(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            for key, mart in marts.by_key.items():
                replace_table(
                    batch_df.filter(F.col("key") == key).select(key, "count"), mart
                )
        finally:
            batch_df.unpersist()

    for key, mart in marts.by_key.items():
        ensure_table(spark, mart, counts.select(key, "count").schema)
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish_marts)
    return run.start_stateful(spark, writer)


def start_sliding_counts(
    messages: DataFrame,
    offense_codes: DataFrame,
    table: str,
    run: StreamRun,
    window_days: int = 7,
) -> StreamingQuery:
    """Maintain counts of new and violent reports per district over windows that slide by one day.

    The state holds daily counts, which are expanded into windows only when published.
    """
    spark = messages.sparkSession
    inserts = messages.filter(F.col("change_kind") == "insert")
    reports = select_typed_fields(
        inserts, ["new_date"], ["update_id", "district", "iucr"]
    )
    daily_counts = (
        with_offense_attributes(reports.dropDuplicates(["update_id"]), offense_codes)
        .groupBy("new_date", "district")
        .agg(F.count("*").alias("count"), F.count_if("is_violent").alias("violent"))
    )

    def aggregate_windows(counts: DataFrame) -> DataFrame:
        return (
            explode_steps(counts, "days_in", range(window_days))
            .groupBy(
                F.date_sub("new_date", F.col("days_in")).alias("window_start"),
                "district",
            )
            .agg(F.sum("count").alias("count"), F.sum("violent").alias("violent"))
        )

    ensure_table(spark, table, aggregate_windows(daily_counts).schema)
    writer = daily_counts.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _batch_id: replace_table(aggregate_windows(batch_df), table)
    )
    return run.start_stateful(spark, writer, on_disk=True)


def stream_count_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports and return both count marts."""
    marts = MartTables.in_namespace(create_scratch_namespace(spark))
    reports = stream_dataset(spark, data_dir, "incidents")
    start_mart_counts(reports, marts, StreamRun.from_scratch(spark)).awaitTermination()
    return marts.read(spark)


def stream_district_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and count new and violent reports per district and sliding week."""
    table = f"{create_scratch_namespace(spark)}.district_windows"
    messages = stream_dataset(spark, data_dir, "incident_updates")
    offense_codes = read_dataset(spark, data_dir, "offense_codes")
    start_sliding_counts(
        messages, offense_codes, table, StreamRun.from_scratch(spark)
    ).awaitTermination()
    return read_table(spark, table)
