"""Parquet tables in the session catalog, replaced using a stage-and-swap pattern.

Overwriting a table in place destroys the old rows before the new ones are known to be valid.
Instead, each write is staged in a new directory, registered as an external table and then renamed
to the target. A failed or cancelled job leaves the previous table intact, and a job can read the
table it replaces. Concurrent writers to the same table are not supported.
"""

import posixpath
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.session import RECOMMENDED_SETTINGS, session_settings
from blotter.sources.catalog import (
    drop_external_table,
    get_partition_locations,
    resolve_published_name,
    qualified_name,
    sql_literal,
    swap_table,
)
from blotter.sources.packs import (
    get_packed_shuffle_settings,
    rebalance_packed,
    should_pack,
)
from blotter.storage import (
    UniqueDirectory,
    absolute_path,
    register_cleanup,
    ensure_dir,
    glob_paths,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COLUMN_ORDER_PROPERTY = "blotter.columns"
_COMPRESSION_CODEC_KEY = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning and the sort order within its files.

    ``gather`` shuffles rows by the partition column before writing. Adaptive query execution then
    splits large partitions across tasks and writes small ones as a single file. Large tables are
    shuffled as compressed packs of rows. Files use zstd unless the session configures a codec.
    """

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    gather: bool = True

    @property
    def partition_columns(self) -> list[str]:
        """The partition column as a list, or an empty list for an unpartitioned table."""
        return [self.partition_by] if self.partition_by else []

    @contextmanager
    def arranged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Rebalance and sort ``df`` for a write that runs inside the ``with`` block."""
        spark = df.sparkSession
        settings = {
            _COMPRESSION_CODEC_KEY: spark.conf.get(
                _COMPRESSION_CODEC_KEY, RECOMMENDED_SETTINGS[_COMPRESSION_CODEC_KEY]
            )
        }
        if self.partition_by and self.gather:
            # Even a tiny partition requires a file write, so spread them across all cores.
            settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "16k"
            if should_pack(df):
                df = rebalance_packed(df, self.partition_by)
                settings |= get_packed_shuffle_settings(spark)
            else:
                df = df.hint("rebalance", self.partition_by)
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.partition_columns, *self.cluster_by)
        with session_settings(spark, settings):
            yield df

    def holding(self, values: Collection) -> Column:
        """Build a partition pruning filter for ``values``; ``None`` selects the null partition."""
        literals = ", ".join(
            sql_literal(value) for value in values if value is not None
        )
        predicate = (
            F.expr(f"{self.partition_by} IN ({literals})") if literals else F.lit(False)
        )
        return (
            predicate | F.col(self.partition_by).isNull()
            if None in values
            else predicate
        )


UNPARTITIONED_LAYOUT = TableLayout()
CURATED_LAYOUT = TableLayout("month", ("primary_type",))


@dataclass(frozen=True)
class StagedTable:
    """Fully written files that are invisible to readers until published under a table name."""

    spark: SparkSession
    folder: str
    schema: StructType
    layout: TableLayout = UNPARTITIONED_LAYOUT

    def read(self) -> DataFrame:
        """Read the staged data for validation or further processing before publishing."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder)
            .select(self.schema.names)
        )

    def partition(self, value: str, columns: Sequence[str]) -> "StagedTable":
        """Return the selected columns of one partition as an unpartitioned staged table."""
        partition_dir = ensure_dir(
            self.spark, f"{self.folder}/{self.layout.partition_by}={value}"
        )
        return StagedTable(
            self.spark,
            partition_dir,
            StructType([self.schema[name] for name in columns]),
        )

    def publish(
        self,
        name: str,
        properties: Mapping[str, str] | None = None,
        retained_partition_dirs: Collection[str] = (),
    ) -> None:
        """Publish the staged files and any retained partition directories as table ``name``."""
        spark = self.spark
        staging_table = f"{qualified_name(name)}__next"
        table_properties = {
            **(properties or {}),
            _COLUMN_ORDER_PROPERTY: ",".join(self.schema.names),
        }
        properties_sql = ", ".join(
            " = ".join(map(sql_literal, entry)) for entry in table_properties.items()
        )
        partitioning_sql = "".join(
            f"PARTITIONED BY ({key})" for key in self.layout.partition_columns
        )
        drop_external_table(spark, staging_table)
        spark.sql(
            f"CREATE TABLE {staging_table} ({self.schema.toDDL()}) USING parquet {partitioning_sql} "
            f"LOCATION {sql_literal(self.folder)} TBLPROPERTIES ({properties_sql})"
        )
        if partitioning_sql:
            spark.catalog.recoverPartitions(staging_table)
        if retained_partition_dirs:
            clauses = (
                _partition_clause(self.layout, path) for path in retained_partition_dirs
            )
            spark.sql(f"ALTER TABLE {staging_table} ADD {' '.join(clauses)}")
        swap_table(spark, staging_table, name)


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> str:
    """Create a namespace if it does not exist, at ``location`` or in the warehouse directory."""
    location_clause = (
        f"LOCATION {sql_literal(absolute_path(spark, location))}" if location else ""
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {qualified_name(name)} {location_clause}"
    )
    return name


def create_scratch_namespace(spark: SparkSession) -> str:
    """Create an empty namespace in the shared directory to isolate a run."""
    name = create_namespace(
        spark, f"blotter_{uuid.uuid4().hex}", UniqueDirectory(spark, "tables").path
    )
    # The tables are external, so CASCADE deletes nothing outside the namespace's own directory.
    register_cleanup(lambda: spark.sql(f"DROP NAMESPACE {name} CASCADE"))
    return name


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether the table has been published."""
    return spark.catalog.tableExists(resolve_published_name(spark, name))


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the published table's properties, or an empty dict if it does not exist."""
    name = resolve_published_name(spark, name)
    if not spark.catalog.tableExists(name):
        return {}
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the latest published version, with the partition column in its declared position."""
    name = resolve_published_name(spark, name)
    spark.catalog.refreshTable(name)
    columns = (
        get_table_properties(spark, name).get(_COLUMN_ORDER_PROPERTY, "*").split(",")
    )
    return spark.table(name).select(columns)


def get_partition_dirs(spark: SparkSession, name: str) -> dict[str | None, str]:
    """Map each partition value, as a string, to its directory."""
    locations = get_partition_locations(spark, resolve_published_name(spark, name))
    return {_parse_partition_value(path): path for path in locations}


def create_version_dir(spark: SparkSession, name: str) -> UniqueDirectory:
    """Create an empty directory for a table's next version."""
    return UniqueDirectory(spark, "version", _get_versions_dir(spark, name))


def stage_table(
    df: DataFrame, name: str, layout: TableLayout = UNPARTITIONED_LAYOUT
) -> StagedTable:
    """Write the files of a table's next version without publishing them."""
    return stage_table_into(df, create_version_dir(df.sparkSession, name), layout)


def stage_table_into(
    df: DataFrame,
    version_dir: UniqueDirectory,
    layout: TableLayout = UNPARTITIONED_LAYOUT,
) -> StagedTable:
    """Like :func:`stage_table`, but write to a directory managed by the caller."""
    spark, path = df.sparkSession, version_dir.path
    with layout.arranged(df) as output_df:
        output_df.write.mode("append").partitionBy(layout.partition_columns).parquet(
            path
        )
    return StagedTable(spark, path, df.schema.toNullable(), layout)


def replace_table(
    df: DataFrame,
    name: str,
    layout: TableLayout = UNPARTITIONED_LAYOUT,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create a table, or replace its data, schema and partitions."""
    stage_table(df, name, layout).publish(name, properties)


def write_and_read_back(
    df: DataFrame, table: str, layout: TableLayout = UNPARTITIONED_LAYOUT
) -> DataFrame:
    """Write ``df`` to a table in a scratch namespace and read it back."""
    name = f"{create_scratch_namespace(df.sparkSession)}.{table}"
    replace_table(df, name, layout)
    return read_table(df.sparkSession, name)


def create_empty_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    layout: TableLayout = UNPARTITIONED_LAYOUT,
) -> None:
    """Create an empty table, replacing any existing one."""
    path = create_version_dir(spark, name).path
    StagedTable(spark, path, schema.toNullable(), layout).publish(name)


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    layout: TableLayout = UNPARTITIONED_LAYOUT,
) -> None:
    """Create an empty table if it does not exist."""
    if not table_exists(spark, name):
        create_empty_table(spark, name, schema, layout)


def replace_partitions(
    df: DataFrame,
    name: str,
    layout: TableLayout,
    values: Collection,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Replace the partitions listed in ``values`` with ``df`` in a single table swap.

    A listed partition that receives no rows is dropped. Other partitions keep their existing files.
    """
    spark = df.sparkSession
    replaced_values = {None if value is None else str(value) for value in values}
    retained_dirs = [
        path
        for value, path in get_partition_dirs(spark, name).items()
        if value not in replaced_values
    ]
    staged = stage_table(df.select(read_table(spark, name).columns), name, layout)
    staged.publish(
        name, {**get_table_properties(spark, name), **(properties or {})}, retained_dirs
    )


def append_rows(
    df: DataFrame, name: str, layout: TableLayout = UNPARTITIONED_LAYOUT
) -> None:
    """Append rows to an existing table as new files."""
    spark = df.sparkSession
    name = resolve_published_name(spark, name)
    spark.catalog.refreshTable(name)
    with layout.arranged(df) as output_df:
        output_df.select(spark.table(name).columns).write.insertInto(name)


def versioned_table_name(name: str, run_date: date) -> str:
    """Return the catalog name of the table version retained for ``run_date``."""
    return f"{qualified_name(name)}__{run_date:%Y%m%d}"


def list_retained_versions(spark: SparkSession, name: str) -> dict[date, str]:
    """Map the run date of each version in the catalog to its :func:`versioned_table_name`."""
    namespace, _, table = qualified_name(name).rpartition(".")
    namespace_clause = f"IN {namespace}" if namespace else ""
    matches = (
        spark.sql(f"SHOW TABLES {namespace_clause} LIKE '{table}__*'")
        .select("tableName")
        .collect()
    )
    suffixes = (matched_name[len(table) + 2 :] for (matched_name,) in matches)
    run_dates = [
        date.fromisoformat(suffix)
        for suffix in suffixes
        if re.fullmatch(r"\d{8}", suffix)
    ]
    return {run_date: versioned_table_name(name, run_date) for run_date in run_dates}


def list_superseded_dirs(spark: SparkSession, name: str) -> list[str]:
    """List directories of old or failed writes that neither the table nor a retained version uses.

    They are not deleted, because in-flight queries may still be reading them. The list is intended
    for external storage cleanup and should be computed while no job is writing to the table.
    """
    live_tables = [
        resolve_published_name(spark, name),
        *list_retained_versions(spark, name).values(),
    ]
    referenced_dirs = {
        _relative_version_path(path)
        for table in live_tables
        for path in _get_table_locations(spark, table)
    }
    retained_dirs = referenced_dirs | {
        posixpath.dirname(path) for path in referenced_dirs
    }
    version_glob = f"{_get_versions_dir(spark, name)}/version-*"
    candidate_dirs = glob_paths(spark, version_glob) + [
        partition_dir
        for partition_dir in glob_paths(spark, f"{version_glob}/*=*")
        if _relative_version_path(posixpath.dirname(partition_dir)) in retained_dirs
    ]
    return sorted(
        path
        for path in candidate_dirs
        if _relative_version_path(path) not in retained_dirs
    )


def _get_versions_dir(spark: SparkSession, name: str) -> str:
    namespace, _, table = qualified_name(name).rpartition(".")
    database = spark.catalog.getDatabase(namespace or spark.catalog.currentDatabase())
    return f"{database.locationUri}/{table.lower()}.versions"


def _relative_version_path(path: str) -> str:
    """Return the path relative to the versions directory, so comparisons ignore the URI prefix."""
    return path.rpartition(".versions/")[2]


def _get_table_locations(spark: SparkSession, name: str) -> list[str]:
    metadata_df = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").select(
        "col_name", "data_type"
    )
    metadata = dict(metadata_df.collect())
    partition_dirs = (
        get_partition_locations(spark, name)
        if "# Partition Information" in metadata
        else []
    )
    return [metadata["Location"], *partition_dirs]


def _parse_partition_value(partition_dir: str) -> str | None:
    value = unquote(posixpath.basename(partition_dir).partition("=")[2])
    return None if value == _NULL_PARTITION else value


def _partition_clause(layout: TableLayout, partition_dir: str) -> str:
    value = sql_literal(_parse_partition_value(partition_dir))
    return f"PARTITION ({layout.partition_by} = {value}) LOCATION {sql_literal(partition_dir)}"
