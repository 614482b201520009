"""Daily refresh job: load CSV files, then build the raw table, curated table and count marts.

Each stage builds one table from persisted data only and publishes it tagged with the run ID. That
ID is the job's only state: restarting with the same ID skips the stages already completed under it.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.dating import with_dates
from blotter.plans.refresh.marts import (
    MartTables,
    category_counts,
    daily_counts,
    publish_marts,
)
from blotter.plans.refresh.tables import register_raw_table
from blotter.sources.csv_records import STANDARD_CSV, Dialect, read_reports
from blotter.sources.datasets import read_dataset
from blotter.sources.landing import (
    EXPORT_GLOB,
    land_files,
    file_name_matches,
    read_delivery,
)
from blotter.sources.warehouse import (
    CURATED_LAYOUT,
    UNPARTITIONED_LAYOUT,
    TableLayout,
    StagedTable,
    read_table,
    replace_table,
    create_scratch_namespace,
    stage_table,
    table_exists,
    get_table_properties,
)

STAGES = ("raw", "curated", "category", "daily")

_RUN_ID_PROPERTY = "blotter.run_id"
_log = logging.getLogger(__name__)

# A stage writes the next version of the given table without publishing it.
_Stage = Callable[[str], StagedTable]


@dataclass(frozen=True)
class RefreshTables:
    """Names of the tables replaced by a refresh."""

    raw: str
    curated: str
    marts: MartTables

    @classmethod
    def in_namespace(cls, namespace: str) -> "RefreshTables":
        """Return the default table names in ``namespace``."""
        return cls(
            f"{namespace}.raw",
            f"{namespace}.curated",
            MartTables.in_namespace(namespace),
        )

    @property
    def by_stage(self) -> dict[str, str]:
        """Table names keyed by stage, in execution order."""
        return dict(
            zip(STAGES, (self.raw, self.curated, self.marts.category, self.marts.daily))
        )


def run_refresh(
    spark: SparkSession,
    pattern: str,
    tables: RefreshTables,
    *,
    run_id: str | None = None,
    last_stage: str = STAGES[-1],
    dialect: Dialect = STANDARD_CSV,
    allow_no_files: bool = False,
    min_share: float = 0.0,
) -> list[str]:
    """Rebuild the tables from the files matching ``pattern`` and return the stages that ran.

    The first stage validates every field of every record, including timestamps, so an invalid
    delivery leaves all tables unchanged. It also rejects a delivery with less than ``min_share``
    of the previous row count, which indicates a missing file. To resume a run that failed or
    stopped at an earlier ``last_stage``, pass its ``run_id``.
    """

    def stage_raw(table: str) -> StagedTable:
        incidents = read_reports(
            spark, pattern, dialect, check_dates=True, allow_no_files=allow_no_files
        )
        staged = stage_table(incidents, table)
        if min_share and table_exists(spark, table):
            new_count = staged.read().count()
            old_count = read_table(spark, table).count()
            if new_count < min_share * old_count:
                raise ValueError(
                    f"the delivery has only {new_count} rows where {table} has {old_count}"
                )
        return staged

    def make_stage(
        transform: Callable[[DataFrame], DataFrame], source: str, layout: TableLayout
    ) -> _Stage:
        return lambda table: stage_table(
            transform(read_table(spark, source)), table, layout
        )

    stages = {
        "raw": stage_raw,
        "curated": make_stage(with_dates, tables.raw, CURATED_LAYOUT),
        "category": make_stage(category_counts, tables.curated, UNPARTITIONED_LAYOUT),
        "daily": make_stage(daily_counts, tables.curated, UNPARTITIONED_LAYOUT),
    }
    run_id = run_id or uuid.uuid4().hex
    executed_stages = []
    for stage_name in STAGES[: STAGES.index(last_stage) + 1]:
        table = tables.by_stage[stage_name]
        if (
            executed_stages
            or get_table_properties(spark, table).get(_RUN_ID_PROPERTY) != run_id
        ):
            _run_stage(stages[stage_name], table, run_id)
            executed_stages.append(stage_name)
    return executed_stages


def refresh_from_lines(
    lines: DataFrame, files: str, tables: RefreshTables, **options: Any
) -> None:
    """Land the files matching the ``files`` glob, run the refresh and delete them on success.

    ``options`` are passed to :func:`run_refresh`. Unless ``allow_no_files`` is set, a glob with
    no matches raises an error and leaves all tables unchanged.
    """
    landing = land_files(lines.filter(file_name_matches(files)))
    run_refresh(lines.sparkSession, landing.all_files, tables, **options)
    landing.clear()


def reconcile_row_counts(spark: SparkSession, tables: RefreshTables) -> DataFrame:
    """Return each table's row count and incident count. Incident counts must all match."""

    def count_rows(stage: str, table: str) -> DataFrame:
        is_mart = table in tables.marts.by_key.values()
        incident_count = (
            F.coalesce(F.sum("count"), F.lit(0)) if is_mart else F.count("*")
        )
        return read_table(spark, table).agg(
            F.lit(stage).alias("table_name"),
            F.count("*").alias("stored_rows"),
            incident_count.alias("incident_rows"),
        )

    return reduce(
        DataFrame.union, (count_rows(*entry) for entry in tables.by_stage.items())
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh on the delivered export and return both count marts."""
    tables = RefreshTables.in_namespace(create_scratch_namespace(spark))
    lines = read_dataset(spark, data_dir, "landing_lines")
    refresh_from_lines(lines, EXPORT_GLOB, tables, allow_no_files=True)
    return tables.marts.read(spark)


def full_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh between the two mart stages, resume it and reconcile the row counts."""
    tables = RefreshTables.in_namespace(create_scratch_namespace(spark))
    landing = land_files(read_delivery(spark, data_dir, EXPORT_GLOB))
    pattern = landing.pattern(EXPORT_GLOB)
    run_id = uuid.uuid4().hex
    run_refresh(
        spark,
        pattern,
        tables,
        run_id=run_id,
        last_stage="category",
        allow_no_files=True,
    )
    run_refresh(spark, pattern, tables, run_id=run_id, allow_no_files=True)
    landing.clear()
    return reconcile_row_counts(spark, tables)


def refresh_over_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh previously loaded tables and count curated rows per month and category."""
    tables = RefreshTables.in_namespace(create_scratch_namespace(spark))
    register_raw_table(spark, data_dir, tables.raw)
    replace_table(
        with_dates(read_table(spark, tables.raw), strict=False),
        tables.curated,
        CURATED_LAYOUT,
    )
    publish_marts(spark, tables.curated, tables.marts)

    lines = read_dataset(spark, data_dir, "landing_lines")
    refresh_from_lines(lines, EXPORT_GLOB, tables, allow_no_files=True)
    return read_table(spark, tables.curated).groupBy("month", "primary_type").count()


def _run_stage(stage: _Stage, table: str, run_id: str) -> None:
    _log.info("run %s builds %s", run_id, table)
    try:
        stage(table).publish(table, {_RUN_ID_PROPERTY: run_id})
    except (PySparkException, Py4JJavaError, OSError) as error:
        _log.warning("building %s failed and is tried once more: %s", table, error)
        stage(table).publish(table, {_RUN_ID_PROPERTY: run_id})
