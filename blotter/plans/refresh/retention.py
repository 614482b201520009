"""Versioned refreshes with a retention policy to limit storage growth.

Each table version is also published under its run date, so it can be queried and compared with
later versions until it expires. The job tracks the directories it creates and deletes only those.
An expired version from an earlier process is only dropped from the catalog, after which
``list_superseded_dirs`` lists its directory.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.dating import with_dates
from blotter.operators.fields import field
from blotter.operators.versions import distinct_inserts
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.catalog import drop_external_table
from blotter.sources.datasets import read_incidents, read_updates
from blotter.sources.warehouse import (
    CURATED_LAYOUT,
    UNPARTITIONED_LAYOUT,
    TableLayout,
    StagedTable,
    list_retained_versions,
    create_version_dir,
    create_scratch_namespace,
    stage_table_into,
    versioned_table_name,
)
from blotter.storage import UniqueDirectory, glob_paths, materialize

_RUN_DAYS = (date(2023, 12, 1), date(2023, 12, 2), date(2023, 12, 31))


@dataclass(frozen=True)
class _TableVersion:
    run_day: date
    folder: UniqueDirectory


class VersionedRefresh:
    """Refreshes the raw and curated tables, expiring old versions after ``retention_days``."""

    def __init__(
        self, spark: SparkSession, raw: str, curated: str, retention_days: int = 30
    ):
        if retention_days < 0:
            raise ValueError("the retention cannot be negative")
        self._spark = spark
        self._raw = raw
        self._curated = curated
        self._retention = timedelta(retention_days)
        self._written: list[_TableVersion] = []

    def run(
        self, incidents: DataFrame, run_day: date, strict: bool = True
    ) -> dict[str, StagedTable]:
        """Replace both tables, purge expired versions and return the new versions by table name.

        Both tables are staged before either is published, and published before anything is purged.
        """
        old_versions = list(self._written)
        raw = self._stage(incidents, self._raw, UNPARTITIONED_LAYOUT, run_day)
        curated = self._stage(
            with_dates(raw.read(), strict), self._curated, CURATED_LAYOUT, run_day
        )
        staged = {self._raw: raw, self._curated: curated}
        for table, version in staged.items():
            version.publish(versioned_table_name(table, run_day))
            version.publish(table)

        retention_cutoff = run_day - self._retention
        for table in staged:
            for version_day, versioned_table in list_retained_versions(
                self._spark, table
            ).items():
                if version_day <= retention_cutoff and version_day != run_day:
                    drop_external_table(self._spark, versioned_table)
        for old_version in old_versions:
            if old_version.run_day <= retention_cutoff:
                old_version.folder.remove()
                self._written.remove(old_version)
        return staged

    def _stage(
        self, df: DataFrame, table: str, layout: TableLayout, run_day: date
    ) -> StagedTable:
        version_dir = create_version_dir(self._spark, table)
        self._written.append(_TableVersion(run_day, version_dir))
        return stage_table_into(df, version_dir, layout)


def refresh_with_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three refreshes with 30-day retention and summarize each version's rows by month."""
    namespace = create_scratch_namespace(spark)
    job = VersionedRefresh(
        spark, f"{namespace}.raw", f"{namespace}.curated", retention_days=30
    )
    inserts = materialize(distinct_inserts(read_updates(spark, data_dir)))
    versions = []
    for run_day in _RUN_DAYS:
        new_df = inserts.filter(F.col("published_at").cast("date") < run_day).select(
            *INCIDENT_COLUMNS
        )
        staged = job.run(
            read_incidents(spark, data_dir).union(new_df), run_day, strict=False
        )
        for table, version in staged.items():
            written_counts = materialize(_count_rows_by_month(version, "written_rows"))
            versions.append((table, run_day, version, written_counts))
    return reduce(
        DataFrame.union, (_summarize_version(*version) for version in versions)
    )


def _count_rows_by_month(version: StagedTable, count_col: str) -> DataFrame:
    month = version.layout.partition_by or field("month")
    return version.read().groupBy(month).agg(F.count("*").alias(count_col))


def _summarize_version(
    table: str, run_day: date, version: StagedTable, counts: DataFrame
) -> DataFrame:
    retained = list_retained_versions(version.spark, table)
    status = (
        "expired"
        if run_day not in retained
        else "current" if run_day == max(retained) else "kept"
    )
    counts = counts.withColumn("stored_rows", F.lit(0))
    if glob_paths(version.spark, version.folder):
        stored_counts = _count_rows_by_month(version, "stored_rows")
        counts = counts.unionByName(stored_counts, allowMissingColumns=True)
    return counts.groupBy(
        F.lit(table.rpartition(".")[2]).alias("table_name"),
        F.lit(run_day).alias("run_day"),
        "month",
        F.lit(status).alias("status"),
    ).agg(
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("written_rows", "stored_rows")
        )
    )
