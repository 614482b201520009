"""Connectors for tables in the session catalog or in any Spark data source."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.warehouse import read_table, replace_table


@dataclass(frozen=True)
class ConnectorTable:
    """A table identified by a data source format and its options."""

    format: str
    options: Mapping[str, str]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the whole table."""
        return spark.read.format(self.format).options(**self.options).load()

    def overwrite(self, df: DataFrame) -> None:
        """Create or overwrite the table. Atomicity depends on the data source."""
        df.write.format(self.format).options(**self.options).mode("overwrite").save()


class Warehouse(Protocol):
    """Interface for reading and writing tables by name."""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a whole table."""

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Create or overwrite a table."""


class SessionCatalog(Warehouse):
    """Warehouse backed by the session catalog, where an overwrite is published all at once."""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, name)

    def overwrite(self, df: DataFrame, name: str) -> None:
        replace_table(df, name)


@dataclass(frozen=True)
class ExternalWarehouse(Warehouse):
    """Warehouse backed by a data source. ``table_option`` selects the table, e.g. JDBC ``dbtable``."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    table_option: str = "path"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self._table(name).read(spark)

    def overwrite(self, df: DataFrame, name: str) -> None:
        self._table(name).overwrite(df)

    def _table(self, name: str) -> ConnectorTable:
        return ConnectorTable(self.format, {**self.options, self.table_option: name})


CATALOG = SessionCatalog()
