"""Read and write the yearly CSV shards used to deliver incidents to a landing area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.bounded import partition_values
from blotter.schema import EXPORT_YEARS, INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.sources.csv_records import STANDARD_CSV
from blotter.sources.datasets import read_incidents
from blotter.storage import UniqueDirectory, glob_paths

_CSV_OPTIONS = {**STANDARD_CSV.options, "lineSep": "\n"}

# Multiline CSV files are not splittable (one task per file), so cap their size.
_RECORDS_PER_FILE = 250_000


def write_year_shards(
    incidents: DataFrame, destination: str, years: Sequence[int] = EXPORT_YEARS
) -> None:
    """Write each year's incidents to ``destination/shard_year=YEAR``, overwriting that shard.

    Shards for years outside ``years`` and other files under ``destination`` are left unchanged.
    """
    export_df = incidents.select(*INCIDENT_COLUMNS).filter(
        F.col("incident_year").isin(list(years))
    )
    existing_years = [
        year
        for year in years
        if glob_paths(incidents.sparkSession, f"{destination}/shard_year={year}")
    ]
    (
        export_df.withColumn("shard_year", F.col("incident_year"))
        .write.mode("overwrite")
        .options(
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=_RECORDS_PER_FILE,
            **_CSV_OPTIONS,
        )
        .partitionBy("shard_year")
        .csv(destination)
    )
    # Dynamic partition overwrite skips years that no longer have rows, so clear their stale shards.
    if existing_years:
        for year in set(existing_years).difference(
            partition_values(export_df, "incident_year")
        ):
            header_writer = (
                export_df.limit(0).write.mode("overwrite").options(**_CSV_OPTIONS)
            )
            header_writer.csv(f"{destination}/shard_year={year}")


def read_year_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read shards as ``shard_year`` plus the 22 incident columns. Supports multiline values."""
    return (
        spark.read.schema(f"{INCIDENT_SCHEMA.toDDL()}, shard_year int")
        .options(
            multiLine="true",
            mode="FAILFAST",
            pathGlobFilter="part-*.csv",
            **_CSV_OPTIONS,
        )
        .csv(path)
        .select("shard_year", *INCIDENT_COLUMNS)
    )


def yearly_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incidents as one CSV shard per export year and read them back."""
    destination = UniqueDirectory(spark, "shards").path
    write_year_shards(read_incidents(spark, data_dir), destination)
    return read_year_shards(spark, destination)
