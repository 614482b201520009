"""Match new reports without an arrest to the first update that records one.

A stream-stream join needs a watermark to emit unmatched rows, which would drop late data. Instead,
both event types are stored in a table partitioned into periods as long as the match window. An
event can only affect its own period and the previous one, so a micro-batch recomputes only those.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.times import wall_seconds
from blotter.operators.bounded import partition_values
from blotter.operators.sequences import with_next_marked_time
from blotter.operators.versions import arrest_events
from blotter.sources.datasets import stream_dataset
from blotter.sources.warehouse import (
    TableLayout,
    ensure_table,
    read_table,
    replace_partitions,
    create_scratch_namespace,
)
from blotter.storage import materialize
from blotter.streaming.running import StreamRun

_PERIOD_LAYOUT = TableLayout("period")


def start_followups(
    messages: DataFrame,
    table: str,
    run: StreamRun,
    match_window: timedelta = timedelta(days=30),
) -> StreamingQuery:
    """Maintain a table of open reports and arrests, read by :func:`read_matched_reports`."""
    spark = messages.sparkSession
    period = F.floor(
        wall_seconds(F.col("published_at")) / match_window.total_seconds()
    ).alias("period")
    events = arrest_events(messages).select(
        "update_id", "id", "published_at", "is_arrest", period
    )
    if run.is_first(spark):
        template_df = events.withColumn("arrest_at", F.col("published_at"))
        ensure_table(spark, table, template_df.schema, _PERIOD_LAYOUT)
    writer = events.writeStream.foreachBatch(
        lambda batch_df, _: _merge_followup_batch(batch_df, table, match_window)
    )
    return run.start(writer)


def read_matched_reports(spark: SparkSession, table: str) -> DataFrame:
    """Read reports filed without an arrest, with the first arrest time in the window, if any."""
    reports = read_table(spark, table).filter(~F.col("is_arrest"))
    return reports.drop("is_arrest", "period").withColumnRenamed(
        "published_at", "reported_at"
    )


def stream_arrest_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new reports without an arrest, each with the first arrest recorded within 30 days."""
    table = f"{create_scratch_namespace(spark)}.followups"
    messages = stream_dataset(spark, data_dir, "incident_updates")
    start_followups(messages, table, StreamRun.from_scratch(spark)).awaitTermination()
    return read_matched_reports(spark, table)


def _merge_followup_batch(
    batch_df: DataFrame, table: str, match_window: timedelta
) -> None:
    """Merge a micro-batch into the table, deduplicating events so replays are idempotent."""
    affected_periods = {
        period - offset
        for period in partition_values(batch_df, "period")
        for offset in (0, 1)
    }
    if not affected_periods:
        return
    periods_to_read = affected_periods | {period + 1 for period in affected_periods}
    existing_df = read_table(batch_df.sparkSession, table).filter(
        _PERIOD_LAYOUT.holding(periods_to_read)
    )
    events = materialize(existing_df.drop("arrest_at").unionByName(batch_df).distinct())
    is_within_window = F.col("next_marked") <= F.col("published_at") + match_window
    matched_df = (
        with_next_marked_time(events, ["id"], "published_at", F.col("is_arrest"))
        .withColumn("arrest_at", F.when(is_within_window, F.col("next_marked")))
        .filter(_PERIOD_LAYOUT.holding(affected_periods))
    )
    replace_partitions(matched_df, table, _PERIOD_LAYOUT, affected_periods)
