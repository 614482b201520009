"""Text file readers that track line positions, even when a file is split across tasks."""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.bounded import materialize_for_join
from blotter.sources.datasets import create_file_stream_reader
from blotter.storage import glob_paths, materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def read_record_lines(
    spark: SparkSession, pattern: str, header: bool = True, allow_no_files: bool = False
) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for every non-empty, non-header line.

    By default, matching no files is an error, because it usually means a missed delivery.
    """
    if allow_no_files and not glob_paths(spark, pattern):
        return spark.createDataFrame([], "file_name string, line_text string")
    return _filter_record_lines(_read_one_split_per_task(spark, pattern), header)


def stream_record_lines(
    spark: SparkSession, pattern: str, header: bool = True
) -> DataFrame:
    """Stream record lines from existing and new matching files, like :func:`read_record_lines`."""
    text_df = create_file_stream_reader(spark).text(pattern, lineSep="\n")
    return _filter_record_lines(
        _select_lines_with_position(
            text_df, _row_index_in_run(F.xxhash64(*_file_split_columns()))
        ),
        header,
    )


def read_numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read all lines of matching files as ``file_name``, 1-based ``line_no`` and ``line_text``."""
    lines = materialize(_read_one_split_per_task(spark, pattern))
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets = (
        lines.groupBy("file_name", "split_start")
        .count()
        .withColumn(
            "lines_before", F.sum("count").over(cumulative_window) - F.col("count")
        )
    )
    return lines.join(
        materialize_for_join(offsets), ["file_name", "split_start"]
    ).select(
        "file_name",
        (F.col("lines_before") + F.col("position") + 1).alias("line_no"),
        _line_text(),
    )


def _filter_record_lines(lines: DataFrame, header: bool) -> DataFrame:
    if header:
        lines = lines.filter((F.col("split_start") > 0) | (F.col("position") > 0))
    return lines.filter(~F.col("value").isin("", "\r")).select(
        "file_name", _line_text()
    )


def _file_split_columns() -> tuple[Column, Column]:
    return F.col("_metadata.file_path"), F.col("_metadata.file_block_start")


def _select_lines_with_position(text_df: DataFrame, position: Column) -> DataFrame:
    return text_df.select(*_file_split_columns(), position, "value").toDF(
        "file_name", "split_start", "position", "value"
    )


def _read_one_split_per_task(spark: SparkSession, pattern: str) -> DataFrame:
    """Read one file split per task, so a line's index in its task is also its index in the split.

    Spark does not combine splits when ``openCostInBytes`` equals ``maxPartitionBytes``. A scan uses
    the settings of the session that defined it, so it is defined in a copy of the caller's session.
    """
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        if scan_session.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    scan_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    scan_session.conf.set("spark.sql.files.maxPartitionNum", 2**31 - 1)
    position = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    view_name = f"lines_{uuid.uuid4().hex}"
    _select_lines_with_position(
        scan_session.read.text(pattern, lineSep="\n"), position
    ).createGlobalTempView(view_name)
    lines = spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}")
    spark.catalog.dropGlobalTempView(view_name)
    return lines


def _line_text() -> Column:
    """Strip the trailing CR left by a CRLF line ending. Other carriage returns are preserved."""
    line = F.col("value")
    without_cr = F.left(line, F.length(line) - 1)
    return F.when(line.endswith("\r"), without_cr).otherwise(line).alias("line_text")


def _row_index_in_run(key: Column) -> Column:
    """Number a task's rows in scan order, restarting from 0 whenever the key changes.

    A stream may combine several splits into one task, and a window function would shuffle all the
    text to number it. Only the eight-byte key is sent to the Python worker.
    """

    @F.arrow_udf("long")
    def position_in_run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, last_position = None, -1
        for batch in batches:
            keys = batch.to_numpy()
            indices = np.arange(len(keys))
            run_start = np.where(
                np.r_[True, keys[1:] != keys[:-1]], indices, np.iinfo(np.int64).min
            )
            if keys[0] == last_key:
                run_start[0] = -1 - last_position
            positions = indices - np.maximum.accumulate(run_start)
            last_key, last_position = keys[-1], positions[-1]
            yield pa.array(positions)

    # Mark the UDF as nondeterministic so that the optimizer cannot push filters below it.
    return position_in_run.asNondeterministic()(key)
