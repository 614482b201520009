"""Helpers for building small test inputs and comparing results. All reports built here are synthetic."""

import csv
import io
import math
import os
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.equivalent_sql import with_shared_views
from blotter.schema import DATASET_SCHEMAS, INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.sources.warehouse import read_table

HEADER = ",".join(INCIDENT_COLUMNS)


def get_dataset_dir(scale: str) -> str:
    """Return the directory of the generated dataset for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def format_export_time(timestamp: datetime) -> str:
    """Format a timestamp as it appears in the source export."""
    return f"{timestamp:%m/%d}/{timestamp.year:04} {timestamp:%I:%M:%S %p}"


def report(
    at: datetime | None = None, point: tuple[int, int] | None = None, **values
) -> dict:
    """Build a report from a timestamp, coordinates and column values; other columns are null."""
    if at:
        values["date_text"] = format_export_time(at)
    if point:
        values["x_coordinate"], values["y_coordinate"] = map(str, point)
    return {**dict.fromkeys(INCIDENT_COLUMNS), **values}


def message(
    update_id: int, kind: str, published_at: datetime | None = None, **values
) -> dict:
    """Build a CDC message with a :func:`report` as its payload."""
    published_at = published_at or datetime(2023, 1, 1)
    return dict(
        report(**values),
        update_id=update_id,
        change_kind=kind,
        published_at=published_at,
    )


def csv_line(values: Mapping) -> str:
    """Serialize a report as a single CSV record."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        values.get(name) for name in INCIDENT_COLUMNS
    )
    return buffer.getvalue()


def make_delivery_rows(lines_by_file: Mapping[str, Sequence[str]]) -> list[dict]:
    """Build one delivery row per line, with its file name and 1-based line number."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table using the declared schema of the named dataset table."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(DATASET_SCHEMAS[table_name])
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], table_name: str = "incidents"
) -> DataFrame:
    """Build a DataFrame using the declared schema of the named dataset table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), DATASET_SCHEMAS[table_name]
    )


def generate_reports(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate reports with sequential ids from 0, short codes and dates cycling over three months."""
    values = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(50))
        for name in INCIDENT_COLUMNS
    }
    values["id"] = F.col("id")
    values["date_text"] = F.format_string(
        "%02d/01/2020 01:00:00 AM", F.col("id") % 3 + 1
    )
    columns = (
        values[field.name].cast(field.dataType).alias(field.name)
        for field in INCIDENT_SCHEMA
    )
    return spark.range(num_rows, numPartitions=4).select(*columns)


def write_dataset(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a Parquet dataset and return its directory. Omitted tables are written empty."""
    for name in DATASET_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv(
    path: Path, reports: Iterable[Mapping], extra_lines: Sequence[str] = ()
) -> None:
    """Write reports to a CSV delivery file, followed by any extra raw lines."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *map(csv_line, reports), *extra_lines]) + "\n")


def files_by_partition(spark: SparkSession, table: str) -> dict[str, set[str]]:
    """Return a partitioned table's input files, keyed by partition value."""
    files = defaultdict(set)
    for uri in read_table(spark, table).inputFiles():
        path = Path(urlparse(uri).path)
        files[path.parent.name.partition("=")[2]].add(str(path))
    return dict(files)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's full physical plan in formatted explain mode."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by its jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    # Long sessions evict skipped stages from the status store first; those write no shuffle data.
    retained_stages = filter(sc.statusTracker().getStageInfo, stages)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in retained_stages
    )


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, using floats only as tie-breakers."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(_strip_timezone(column).to_pylist() for column in result.columns)
        )

    def sort_key(row: Sequence) -> list:
        non_float_key = [
            (0, 0) if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        return [
            non_float_key,
            [f"{v:.6e}" for v in row if isinstance(v, float)],
            [v is None for v in row],
        ]

    return sorted(map(tuple, result), key=sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the dataset's tables as views."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def load_typed_incidents(data_dir: str) -> pd.DataFrame:
    """Load a dataset's reports with typed columns parsed by DuckDB."""
    return run_sql(with_shared_views("FROM typed_incidents"), data_dir).to_pandas()


def assert_same_rows(actual, expected) -> None:
    """Assert that two results are equal as multisets, with a 1e-9 tolerance for floats."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [
        _strip_timezone(column).type for column in actual.columns
    ] == expected.schema.types
    assert_same_rows(actual, expected)


def _strip_timezone(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
