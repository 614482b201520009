"""Merge-on-read upserts of reports from a change feed that may be out of order.

Each micro-batch appends its latest versions and deletes without reading the table, so its cost
scales with batch size. Readers merge recent rows with compacted ones, and periodic compaction
persists that merge. Deletes are kept as tombstones so that older messages cannot restore a report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.bounded import materialize_for_join
from blotter.operators.dating import with_dates
from blotter.operators.versions import as_versions, get_latest_versions
from blotter.sources.datasets import stream_dataset
from blotter.sources.warehouse import (
    TableLayout,
    append_rows,
    ensure_table,
    read_table,
    replace_table,
    create_scratch_namespace,
)
from blotter.streaming.running import StreamRun

_TIER_LAYOUT = TableLayout("tier", gather=False)


def start_upserts(
    messages: DataFrame, table: str, run: StreamRun, batches_per_compaction: int = 288
) -> StreamingQuery:
    """Append each micro-batch to the table, creating it if needed, and compact periodically.

    The query is stateless: a stale or replayed message never overrides a newer version. With a
    five-minute trigger, the default compacts once a day.
    """
    spark = messages.sparkSession
    if run.is_first(spark):
        ensure_table(spark, table, _to_recent_tier(messages).schema, _TIER_LAYOUT)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_rows(_to_recent_tier(batch_df), table, _TIER_LAYOUT)
        if (batch_id + 1) % batches_per_compaction == 0:
            compact_versions(batch_df.sparkSession, table)

    return run.start(messages.writeStream.foreachBatch(upsert_batch))


def compact_versions(spark: SparkSession, table: str) -> None:
    """Rewrite the table with one row per ID. Must not run concurrently with other writers."""
    replace_table(
        _read_latest_versions(spark, table).withColumn("tier", F.lit("compacted")),
        table,
        _TIER_LAYOUT,
    )


def read_current_reports(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest version of each non-deleted report, with date and month columns."""
    return with_dates(
        _read_latest_versions(spark, table).filter("NOT deleted").drop("deleted"),
        strict=False,
    )


def stream_current_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change feed into an empty table and return the current reports."""
    table = f"{create_scratch_namespace(spark)}.versions"
    messages = stream_dataset(spark, data_dir, "incident_updates")
    start_upserts(messages, table, StreamRun.from_scratch(spark)).awaitTermination()
    current_df = read_current_reports(spark, table)
    return current_df.select(
        "id", "update_id", "case_number", "primary_type", "arrest", "new_date"
    )


def _to_recent_tier(messages: DataFrame) -> DataFrame:
    return get_latest_versions(as_versions(messages)).withColumn(
        "tier", F.lit("recent")
    )


def _read_latest_versions(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest version of each ID. Only IDs in the recent tier need deduplication."""
    versions_df = read_table(spark, table)
    changed_ids = materialize_for_join(
        versions_df.filter("tier = 'recent'").select("id").distinct()
    )
    unchanged_df = versions_df.filter("tier = 'compacted'").join(
        changed_ids, "id", "left_anti"
    )
    changed_df = versions_df.join(changed_ids, "id", "left_semi")
    return unchanged_df.drop("tier").unionByName(get_latest_versions(changed_df))
