"""The dashboard's two count marts: incidents per category and incidents per day."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.dating import with_dates
from blotter.plans.refresh.tables import register_raw_table
from blotter.sources.connectors import CATALOG, ConnectorTable, Warehouse
from blotter.sources.datasets import read_incidents
from blotter.sources.warehouse import (
    CURATED_LAYOUT,
    read_table,
    replace_table,
    create_scratch_namespace,
)
from blotter.storage import UniqueDirectory


@dataclass(frozen=True)
class MartTables:
    """Table names of the two count marts."""

    category: str
    daily: str

    @classmethod
    def in_namespace(cls, namespace: str) -> "MartTables":
        """Return the default table names in ``namespace``."""
        return cls(f"{namespace}.category_counts", f"{namespace}.daily_counts")

    @property
    def by_key(self) -> dict[str, str]:
        """Table names keyed by grouping column."""
        return {"primary_type": self.category, "new_date": self.daily}

    def read(self, spark: SparkSession, warehouse: Warehouse = CATALOG) -> DataFrame:
        """Return the union of both marts, with a ``mart`` column identifying each row's source."""
        category_df = warehouse.read(spark, self.category).withColumn(
            "mart", F.lit("category")
        )
        daily_df = warehouse.read(spark, self.daily).withColumn("mart", F.lit("daily"))
        combined_df = category_df.unionByName(daily_df, allowMissingColumns=True)
        return combined_df.select("mart", "primary_type", "new_date", "count")


def category_counts(reports: DataFrame) -> DataFrame:
    """Count rows per unnormalized category. Null categories form their own group."""
    return reports.groupBy("primary_type").count()


def daily_counts(dated: DataFrame) -> DataFrame:
    """Count rows per date present in the data. Null dates form their own group."""
    return dated.groupBy("new_date").count()


def publish_marts(
    spark: SparkSession,
    curated_table: str,
    marts: MartTables,
    warehouse: Warehouse = CATALOG,
) -> None:
    """Create or overwrite both count marts. Each scans a single column of the curated table."""
    curated_df = warehouse.read(spark, curated_table)
    warehouse.overwrite(category_counts(curated_df), marts.category)
    warehouse.overwrite(daily_counts(curated_df), marts.daily)


def publish_through_staging(
    df: DataFrame, staging_root: str, publish: Callable[[DataFrame], None]
) -> None:
    """Materialize ``df`` in a new directory under ``staging_root``, then publish from there.

    The target is not modified until the computation has succeeded. Other files under
    ``staging_root`` are neither read nor deleted.
    """
    spark = df.sparkSession
    staging_dir = UniqueDirectory(spark, "staged", staging_root)
    try:
        df.write.mode("append").parquet(staging_dir.path)
        publish(spark.read.schema(df.schema).parquet(staging_dir.path))
    finally:
        staging_dir.remove()


def publish_category_totals(
    spark: SparkSession,
    source: str,
    target: str,
    staging_root: str,
    warehouse: Warehouse = CATALOG,
) -> None:
    """Overwrite ``target`` with the category counts of ``source`` via a staging directory."""
    totals = category_counts(warehouse.read(spark, source))
    publish_through_staging(
        totals, staging_root, lambda df: warehouse.overwrite(df, target)
    )


def publish_all_counts(
    spark: SparkSession,
    warehouse: Warehouse,
    curated_table: str,
    marts: MartTables,
    totals_table: str,
    staging_root: str,
) -> None:
    """Publish to ``warehouse``: the count marts directly and the category totals via staging."""
    publish_marts(spark, curated_table, marts, warehouse)
    publish_category_totals(spark, curated_table, totals_table, staging_root, warehouse)


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per category."""
    return category_counts(read_incidents(spark, data_dir))


def count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per day. Fails on invalid timestamps."""
    return daily_counts(with_dates(read_incidents(spark, data_dir)))


def publish_count_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both count marts from the stored curated table and return them."""
    namespace = create_scratch_namespace(spark)
    curated_table = f"{namespace}.curated"
    marts = MartTables.in_namespace(namespace)
    replace_table(
        with_dates(read_incidents(spark, data_dir), strict=False),
        curated_table,
        CURATED_LAYOUT,
    )
    publish_marts(spark, curated_table, marts)
    return marts.read(spark)


def staged_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw table's category totals via a staging directory and return them."""
    namespace = create_scratch_namespace(spark)
    register_raw_table(spark, data_dir, f"{namespace}.raw")
    staging_root = UniqueDirectory(spark, "staging").path
    publish_category_totals(
        spark, f"{namespace}.raw", f"{namespace}.totals", staging_root
    )
    return read_table(spark, f"{namespace}.totals")


def overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an existing external sink directly with the daily counts and read it back."""
    target = ConnectorTable(
        "parquet", {"path": UniqueDirectory(spark, "daily-counts").path}
    )
    target.overwrite(count_by_category(spark, data_dir))
    target.overwrite(count_by_day(spark, data_dir))
    return target.read(spark)


def staged_overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the category counts as Parquet, load them into an ORC sink and read it back."""
    target = ConnectorTable(
        "orc", {"path": UniqueDirectory(spark, "category-counts").path}
    )
    staging_root = UniqueDirectory(spark, "staging").path
    publish_through_staging(
        count_by_category(spark, data_dir), staging_root, target.overwrite
    )
    return target.read(spark)
