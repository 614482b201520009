"""Read and create tables whose names are only known at runtime."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from blotter.schema import INCIDENT_SCHEMA
from blotter.sources.catalog import qualified_name
from blotter.sources.datasets import read_incidents
from blotter.sources.warehouse import (
    UNPARTITIONED_LAYOUT,
    TableLayout,
    StagedTable,
    read_table,
    replace_table,
    create_scratch_namespace,
)
from blotter.storage import absolute_path

PREVIEW_ROWS = 100


def register_raw_table(spark: SparkSession, data_dir: str, table: str) -> None:
    """Register a dataset's incidents as an external table without moving or rewriting files."""
    location = absolute_path(spark, f"{data_dir}/incidents.parquet")
    StagedTable(spark, location, INCIDENT_SCHEMA).publish(table)


def select_all(
    spark: SparkSession, catalog: str, namespace: str, table: str
) -> DataFrame:
    """Run ``SELECT *`` on a table, binding its three-part name as a SQL parameter."""
    full_name = qualified_name(catalog, namespace, table)
    return spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": full_name})


def replace_table_as(
    spark: SparkSession,
    table: str,
    query: str,
    parameters: Mapping[str, object] | None = None,
    layout: TableLayout = UNPARTITIONED_LAYOUT,
) -> None:
    """Create or replace a table with the result of a SQL query, which may read that table."""
    replace_table(spark.sql(query, args=dict(parameters or {})), table, layout)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full raw table from the catalog by its qualified name."""
    table = f"{create_scratch_namespace(spark)}.raw"
    register_raw_table(spark, data_dir, table)
    return read_table(spark, table)


def parameterized_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full raw table with a SQL query parameterized by table name."""
    namespace = create_scratch_namespace(spark)
    register_raw_table(spark, data_dir, f"{namespace}.raw")
    return select_all(spark, spark.catalog.currentCatalog(), namespace, "raw")


def create_or_replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace an incident table's data and schema with an aggregate of itself and return it."""
    table = f"{create_scratch_namespace(spark)}.reports"
    register_raw_table(spark, data_dir, table)
    totals_sql = (
        "SELECT incident_year, primary_type, count(*) AS count FROM IDENTIFIER(:source)"
    )
    replace_table_as(spark, table, f"{totals_sql} GROUP BY ALL", {"source": table})
    return read_table(spark, table)


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ``PREVIEW_ROWS`` arbitrary incidents; the scan stops at the limit."""
    return read_incidents(spark, data_dir).limit(PREVIEW_ROWS)
