"""Split a backlog of change messages into batches by calendar period."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.storage import UniqueDirectory, glob_paths


def publication_batches(messages: DataFrame, period: str) -> Iterator[DataFrame]:
    """Yield one batch per publication ``month``, ``quarter`` or ``year``, oldest first.

    A single partitioned write avoids rescanning the backlog for every period. The batches are
    backed by temporary files and are only readable until the iteration ends.
    """
    spark = messages.sparkSession
    staging_dir = UniqueDirectory(spark, "batches")
    try:
        period_start = F.trunc(F.col("published_at").cast("date"), period)
        writer = messages.withColumn("period", period_start).write.mode("append")
        writer.partitionBy("period").parquet(staging_dir.path)
        for path in sorted(glob_paths(spark, f"{staging_dir.path}/period=*")):
            yield spark.read.schema(messages.schema).parquet(path)
    finally:
        staging_dir.remove()
