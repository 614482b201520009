"""Versions of a report, from the export and from change messages, and which of them stands.

The version edited last wins; an unreadable edit time counts as the earliest. On a tie a message
beats an exported row, then the greater ``update_id`` wins, then the greater row, column by column.
Winners are found by aggregation, so the versions of one id are reduced before they are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.fields import with_pushdown_barrier, field
from blotter.schema import INCIDENT_COLUMNS


def as_versions(rows: DataFrame) -> DataFrame:
    """The rows or messages that have an id, with ``updated_at``, ``update_id`` and ``deleted``."""
    if "change_kind" in rows.columns:
        rows = rows.withColumn("deleted", F.col("change_kind") == "delete")
        rows = rows.drop("change_kind", "published_at")
    else:
        rows = rows.withColumns(
            {"update_id": F.lit(None).cast("long"), "deleted": F.lit(False)}
        )
    versions = rows.filter(F.col("id").isNotNull()).withColumn(
        "updated_at", field("updated_at")
    )
    return with_pushdown_barrier(versions, ["updated_at"])


def union_versions(incidents: DataFrame, messages: DataFrame) -> DataFrame:
    """The versions in an export together with those in the messages that followed it."""
    return as_versions(incidents).unionByName(as_versions(messages))


def version_sort_key(wanted: Sequence[str] = INCIDENT_COLUMNS) -> Column:
    """A version as a struct that holds the wanted columns and is greatest for the winner.

    Columns after the last wanted one are left out, and so are never read: a tie that only they
    could break is between versions that agree on everything wanted.
    """
    deciding = INCIDENT_COLUMNS[1 : max(map(INCIDENT_COLUMNS.index, wanted)) + 1]
    return F.struct("updated_at", "update_id", *deciding, "deleted")


def get_latest_versions(
    versions: DataFrame, wanted: Sequence[str] = INCIDENT_COLUMNS
) -> DataFrame:
    """The winner of every id, deletions included."""
    winners = versions.groupBy("id").agg(
        F.max(version_sort_key(wanted)).alias("winner")
    )
    return winners.select("id", "winner.*")


def distinct_inserts(
    messages: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """The messages that announce a new report, each once; optionally only some of their columns."""
    inserts = messages.filter(F.col("change_kind") == "insert")
    # A repeated message is an exact copy, and dropping whole copies needs no sort.
    return (inserts.select("update_id", *columns) if columns else inserts).distinct()


def arrest_events(messages: DataFrame) -> DataFrame:
    """The new reports without an arrest and the updates with one, told apart by ``is_arrest``."""
    expected_kind = F.when(F.col("is_arrest"), "update").when(
        ~F.col("is_arrest"), "insert"
    )
    return messages.withColumn("is_arrest", field("arrest")).filter(
        F.col("id").isNotNull() & (F.col("change_kind") == expected_kind)
    )
