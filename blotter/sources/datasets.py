"""Readers for datasets, which store each input table as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from blotter.schema import DATASET_SCHEMAS

# Cap the input per core in each micro-batch so that a backlog is processed incrementally.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's exported incident reports."""
    return read_dataset(spark, data_dir, "incidents")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's incident change events."""
    return read_dataset(spark, data_dir, "incident_updates")


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that limits micro-batch size and does not skip old files."""
    return spark.readStream.options(
        maxBytesPerTrigger=_BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism,
        # Moved files keep their original modification time and must not be skipped as too old.
        maxFileAge="36500d",
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset as a stream of existing and newly arriving files."""
    # Braces turn the path into a glob, since the file stream source rejects a single-file path.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        create_file_stream_reader(spark).schema(DATASET_SCHEMAS[name]).parquet(pattern)
    )
