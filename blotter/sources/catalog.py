"""Session catalog helpers for resolving table names and swapping external tables."""

import re
from datetime import date
from urllib.parse import unquote

from pyspark.sql import SparkSession

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)


def qualified_name(*parts: str | None) -> str:
    """Join the non-empty catalog, namespace and table parts into a SQL-safe identifier."""
    name = ".".join(part for part in parts if part)
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"not a table or namespace name: {name!r}")
    return name


def sql_literal(value: date | int | str | None) -> str:
    """Format a value as a SQL literal, for clauses that do not support parameters."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def swap_table(spark: SparkSession, staging_name: str, name: str) -> None:
    """Rename ``staging_name`` to ``name``, dropping any previous table but keeping its files."""
    backup_name = _backup_table_name(name)
    if spark.catalog.tableExists(name):
        _require_external(spark, name)
        drop_external_table(spark, backup_name)
        _rename_table(spark, name, backup_name)
    _rename_table(spark, staging_name, name)
    drop_external_table(spark, backup_name)


def resolve_published_name(spark: SparkSession, name: str) -> str:
    """Return ``name``, or its backup's name if a swap was interrupted between the two renames."""
    exists = spark.catalog.tableExists
    backup_name = _backup_table_name(name)
    return backup_name if not exists(name) and exists(backup_name) else name


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table's catalog entry if it exists."""
    if spark.catalog.tableExists(name):
        _require_external(spark, name)
        spark.sql(f"DROP TABLE {name}")


def get_partition_locations(spark: SparkSession, name: str) -> list[str]:
    """Return a table's partition locations from the catalog, without listing any files."""
    state = spark._jsparkSession.sessionState()
    table = state.sqlParser().parseTableIdentifier(".".join(name.split(".")[-2:]))
    partitions = (
        state.catalog()
        .listPartitions(table, spark._jvm.scala.Option.empty())
        .toVector()
    )
    return [
        unquote(partitions.apply(i).location().toString())
        for i in range(partitions.size())
    ]


def _backup_table_name(name: str) -> str:
    return f"{qualified_name(name)}__outgoing"


def _rename_table(spark: SparkSession, old_name: str, new_name: str) -> None:
    without_catalog = ".".join(new_name.split(".")[-2:])
    spark.sql(f"ALTER TABLE {old_name} RENAME TO {without_catalog}")


def _require_external(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table; replacing it would delete its data"
        )
