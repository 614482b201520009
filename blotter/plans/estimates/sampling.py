"""Stratified sampling of the raw table for trial runs, with every category represented."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.bounded import materialize_for_join
from blotter.sources.datasets import read_incidents
from blotter.sources.warehouse import write_and_read_back


def file_row_key(table_dir: str) -> Column:
    """Build a unique row key from the Parquet file's table-relative path and the row index."""
    relative_path = F.substring_index("_metadata.file_path", table_dir, -1)
    return F.struct(relative_path.alias("file"), "_metadata.row_index")


def stratified_sample(
    df: DataFrame, stratum_column: str, row_key: Column, fraction: float, seed: int
) -> DataFrame:
    """Sample about ``fraction`` of each stratum (at least one row) and add a ``weight`` column.

    Each row's random value is a hash of the seed and its unique ``row_key``, so duplicates are
    sampled independently and task retries are deterministic. One scan of the stratum column finds
    each stratum's size and minimum value; a second selects the sample. No input rows are shuffled.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    random_value = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_key), 11) / float(
        2**53
    )
    rows = df.withColumns({"_luck": random_value, "_stratum": F.struct(stratum_column)})
    is_sampled = F.col("_luck") < fraction
    stratum_stats = rows.groupBy("_stratum").agg(
        (F.count("*") / F.greatest(F.count_if(is_sampled), F.lit(1))).alias("weight"),
        F.min("_luck").alias("_best_luck"),
    )
    return (
        rows.join(materialize_for_join(stratum_stats), "_stratum")
        .filter(is_sampled | (F.col("_luck") == F.col("_best_luck")))
        .select(*df.columns, "weight")
    )


def lite_table_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a 1% sample of each category in the raw table, with sampling weights."""
    incidents = read_incidents(spark, data_dir)
    row_key = file_row_key("incidents.parquet")
    sample = stratified_sample(
        incidents, "primary_type", row_key, fraction=0.01, seed=0
    )
    return write_and_read_back(sample, "raw_lite")
