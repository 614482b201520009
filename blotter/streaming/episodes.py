"""Sessionize each block's reports into episodes separated by an inactivity gap.

A late report can merge two episodes of any age, so no episode is ever final. Episodes are therefore
stored in a table partitioned by end year, and each micro-batch rewrites only the affected
partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.functions.times import wall_seconds
from blotter.operators.bounded import partition_values, materialize_for_join
from blotter.operators.fields import select_typed_fields
from blotter.sources.datasets import stream_dataset
from blotter.sources.warehouse import (
    TableLayout,
    create_empty_table,
    read_table,
    replace_partitions,
    create_scratch_namespace,
    get_table_properties,
)
from blotter.storage import materialize, materialize_with_metrics
from blotter.streaming.running import StreamRun

_EPISODE_SCHEMA = "block string, first_time timestamp_ntz, last_time timestamp_ntz, count long, year int"
_YEAR_LAYOUT = TableLayout("year")
_LAST_BATCH_PROPERTY = "blotter.last_batch"


def start_episodes(
    reports: DataFrame,
    table: str,
    run: StreamRun,
    max_gap: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Maintain a table of episodes per block from a stream, including single-report episodes."""
    spark = reports.sparkSession
    if run.is_first(spark):
        create_empty_table(
            spark, table, StructType.fromDDL(_EPISODE_SCHEMA), _YEAR_LAYOUT
        )
    # Select here, because column pruning inside foreachBatch does not reach the source.
    writer = reports.select("block", "date_text").writeStream.foreachBatch(
        lambda batch_df, batch_id: merge_episode_batch(
            batch_df, batch_id, table, max_gap
        )
    )
    return run.start(writer)


def merge_episode_batch(
    reports: DataFrame, batch_id: int, table: str, max_gap: timedelta
) -> None:
    """Merge a micro-batch into the table, committing its ID with the data so replays are skipped."""
    spark = reports.sparkSession
    if (
        int(get_table_properties(spark, table).get(_LAST_BATCH_PROPERTY, -1))
        >= batch_id
    ):
        return
    incoming_df, metrics = materialize_with_metrics(
        _preaggregate_episodes(reports, max_gap),
        first_year=F.year(F.min("first_time") - max_gap),
    )
    if metrics["first_year"] is None:
        return
    year_filter = F.col("year") >= metrics["first_year"]
    existing_df = read_table(spark, table).filter(year_filter)
    affected_blocks = materialize_for_join(incoming_df.select("block").distinct())
    candidates_df = existing_df.join(affected_blocks, "block", "left_semi").withColumn(
        "changed", F.lit(False)
    )
    merged_df = materialize(
        _merge_episodes(incoming_df.unionByName(candidates_df.drop("year")), max_gap)
    )

    spanned_years = F.explode(F.sequence(F.year("first_time"), "year")).alias("year")
    affected_years = partition_values(
        merged_df.filter("changed").select(spanned_years).filter(year_filter), "year"
    )
    episodes = existing_df.join(affected_blocks, "block", "left_anti").unionByName(
        merged_df.drop("changed")
    )
    replacement_df = episodes.filter(_YEAR_LAYOUT.holding(affected_years))
    replace_partitions(
        replacement_df,
        table,
        _YEAR_LAYOUT,
        affected_years,
        {_LAST_BATCH_PROPERTY: str(batch_id)},
    )


def stream_block_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports and return episodes of two or more reports with gaps of up to 72 hours."""
    table = f"{create_scratch_namespace(spark)}.episodes"
    reports = stream_dataset(spark, data_dir, "incidents")
    start_episodes(reports, table, StreamRun.from_scratch(spark)).awaitTermination()
    return read_table(spark, table).filter(F.col("count") > 1).drop("year")


def _preaggregate_episodes(reports: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate each block's reports into time buckets of length ``max_gap``.

    Reports in a bucket always share an episode, so even a skewed block needs only one row per bucket.
    """
    time_bucket = F.floor(wall_seconds(F.col("occurred_at")) / max_gap.total_seconds())
    return (
        select_typed_fields(reports, ["block", "occurred_at"])
        .groupBy("block", time_bucket.alias("slot"))
        .agg(
            F.min("occurred_at").alias("first_time"),
            F.max("occurred_at").alias("last_time"),
            F.count("*").alias("count"),
            F.lit(True).alias("changed"),
        )
        .drop("slot")
    )


def _merge_episodes(episodes: DataFrame, max_gap: timedelta) -> DataFrame:
    block_window = Window.partitionBy("block").orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.withColumn("starts", F.col("first_time") > max_previous_end + max_gap)
        .withColumn("episode", F.count_if("starts").over(block_window))
        .groupBy("block", "episode")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("count").alias("count"),
            F.year(F.max("last_time")).alias("year"),
            F.max("changed").alias("changed"),
        )
        .drop("episode")
    )
