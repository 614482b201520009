"""Maintain one current row per report by deduplicating an export and merging later changes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.bounded import (
    broadcast_if_small,
    partition_values,
    split_by_bloom_filter,
    anti_join_keys,
)
from blotter.operators.dating import with_dates
from blotter.operators.versions import (
    as_versions,
    version_sort_key,
    get_latest_versions,
)
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.datasets import read_incidents, read_updates
from blotter.sources.warehouse import (
    CURATED_LAYOUT,
    append_rows,
    create_empty_table,
    read_table,
    replace_partitions,
    replace_table,
    create_scratch_namespace,
)
from blotter.storage import materialize

# Columns that order versions. Messages sharing an update_id are duplicates, so no further
# tiebreaker is needed.
_VERSION_ORDER_COLUMNS = ("updated_at", "update_id")


@dataclass(frozen=True)
class CurrentTables:
    """Names of the curated table (one row per id) and the two auxiliary tables used by merges.

    ``deletions`` stores tombstones, so that a late-arriving older message cannot restore a deleted
    report. ``unidentified`` stores rows that cannot be merged because their id is null.
    """

    current: str
    deletions: str
    unidentified: str

    @classmethod
    def in_namespace(cls, namespace: str) -> "CurrentTables":
        """Return the default table names in ``namespace``."""
        return cls(
            *(
                f"{namespace}.{name}"
                for name in ("reports", "deletions", "unidentified")
            )
        )


def get_latest_rows(incidents: DataFrame) -> DataFrame:
    """Return the latest row per id, with the id's input row count in ``source_rows``."""
    return (
        as_versions(incidents)
        .groupBy("id")
        .agg(
            F.max(version_sort_key()).alias("winner"), F.count("*").alias("source_rows")
        )
        .select("id", "winner.*", "source_rows")
        .select(*INCIDENT_COLUMNS, "source_rows")
    )


def init_from_export(incidents: DataFrame, tables: CurrentTables) -> None:
    """Initialize all three tables from a full export, overwriting existing data."""
    current = _deduplicate_by_id(incidents)
    replace_table(_null_id_rows(incidents), tables.unidentified)
    replace_table(current, tables.current, CURATED_LAYOUT)
    create_empty_table(
        current.sparkSession,
        tables.deletions,
        current.select("id", *_VERSION_ORDER_COLUMNS).schema,
    )


def merge_messages(messages: DataFrame, tables: CurrentTables) -> list[date | None]:
    """Apply inserts, updates and deletes, and return the rewritten month partitions.

    The merge is idempotent: stale and duplicate messages are ignored, so an interrupted run can be
    retried. Partitions are replaced atomically, so a report that moves between months is never
    duplicated or missing.
    """
    spark = messages.sparkSession
    target = read_table(spark, tables.current)
    changes = materialize(
        _newer_versions(messages, target, read_table(spark, tables.deletions))
    )
    upserts = _to_storage_schema(changes.filter(~F.col("deleted")))
    matched = changes.filter(F.col("stored").isNotNull())
    affected_months = matched.select("stored.month").union(upserts.select("month"))
    months = partition_values(affected_months, "month")
    if months:
        unchanged = anti_join_keys(
            target.filter(CURATED_LAYOUT.holding(months)), matched, "id"
        )
        replace_partitions(
            unchanged.unionByName(upserts), tables.current, CURATED_LAYOUT, months
        )

    # Write tombstones after applying the deletes; otherwise a retry would skip them as stale.
    append_rows(changes.filter("deleted"), tables.deletions)
    null_id_rows = messages.filter(F.col("id").isNull()).distinct()
    quarantined = read_table(spark, tables.unidentified)
    append_rows(
        null_id_rows.join(quarantined, "update_id", "left_anti"), tables.unidentified
    )
    return months


def latest_incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export, keeping the latest version of each report."""
    return get_latest_rows(read_incidents(spark, data_dir))


def merge_incident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the export and return the curated table."""
    tables = CurrentTables.in_namespace(create_scratch_namespace(spark))
    init_from_export(read_incidents(spark, data_dir), tables)
    merge_messages(read_updates(spark, data_dir), tables)
    return read_table(spark, tables.current).drop(*_VERSION_ORDER_COLUMNS)


def _null_id_rows(incidents: DataFrame) -> DataFrame:
    null_update_id = F.lit(None).cast("long").alias("update_id")
    return incidents.filter(F.col("id").isNull()).select(
        *INCIDENT_COLUMNS, null_update_id
    )


def _deduplicate_by_id(incidents: DataFrame) -> DataFrame:
    """Return the latest row per id in the storage schema. Rows with unique ids skip the shuffle."""
    id_counts = incidents.filter(F.col("id").isNotNull()).groupBy("id").count()
    unique, duplicates = map(
        as_versions,
        split_by_bloom_filter(incidents, id_counts.filter(F.col("count") > 1), "id"),
    )
    return _to_storage_schema(unique.unionByName(get_latest_versions(duplicates)))


def _to_storage_schema(versions: DataFrame) -> DataFrame:
    return with_dates(
        versions.select(*INCIDENT_COLUMNS, *_VERSION_ORDER_COLUMNS), strict=False
    )


def _newer_versions(
    messages: DataFrame, target: DataFrame, tombstones: DataFrame
) -> DataFrame:
    """Return the latest message per id if it is newer than any existing row or tombstone.

    The ``stored`` column holds the month partition of the row being replaced, if there is one.
    """
    latest = materialize(get_latest_versions(as_versions(messages)))
    existing = (
        target.select("id", *_VERSION_ORDER_COLUMNS, F.struct("month").alias("stored"))
        .unionByName(tombstones, allowMissingColumns=True)
        .join(broadcast_if_small(latest.select("id")), "id", "left_semi")
        .groupBy("id")
        .agg(
            F.max(F.struct(*_VERSION_ORDER_COLUMNS)).alias("standing"),
            F.max("stored").alias("stored"),
        )
    )
    is_newer = F.col("standing").isNull() | (
        F.struct(*_VERSION_ORDER_COLUMNS) > F.col("standing")
    )
    return latest.join(existing, "id", "left").filter(is_newer).drop("standing")
