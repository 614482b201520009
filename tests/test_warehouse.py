import contextlib
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.operators.bounded import create_literal_df
from blotter.plans.refresh.tables import register_raw_table
from blotter.session import session_settings
from blotter.sources.datasets import read_incidents
from blotter.sources.warehouse import (
    CURATED_LAYOUT,
    append_rows,
    create_namespace,
    read_table,
    replace_partitions,
    replace_table,
    create_scratch_namespace,
    list_superseded_dirs,
    get_table_properties,
)
from blotter.storage import UniqueDirectory, materialize, scratch_scope, get_shared_dir
from tests.support import files_by_partition, report, collect_sorted_rows, write_dataset

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


@pytest.fixture
def table(namespace):
    return f"{namespace}.reports"


def create_monthly_df(spark, *rows):
    return create_literal_df(spark, rows, "month date, primary_type string")


def test_replace_table_removes_stale_rows_partitions_and_columns(spark, table):
    replace_table(
        create_monthly_df(spark, (JANUARY, "A")).withColumn("extra", F.lit(1)),
        table,
        CURATED_LAYOUT,
    )
    replace_table(
        create_monthly_df(spark, (MARCH, "B"), (None, "C")), table, CURATED_LAYOUT
    )
    assert collect_sorted_rows(read_table(spark, table)) == [(None, "C"), (MARCH, "B")]
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 2


def test_failed_write_leaves_table_unchanged(spark, table):
    replace_table(spark.range(3), table, properties={"state": "it's old"})
    with pytest.raises(Exception, match="broken"):
        replace_table(spark.range(3).filter(F.raise_error("broken").isNull()), table)
    assert read_table(spark, table).count() == 3
    assert get_table_properties(spark, table)["state"] == "it's old"


def test_replace_table_supports_self_overwrite_with_fully_qualified_name(spark, table):
    replace_table(spark.range(3), table)
    replace_table(read_table(spark, table).filter("id > 0"), f"spark_catalog.{table}")
    assert collect_sorted_rows(read_table(spark, table)) == [(1,), (2,)]


@pytest.mark.parametrize("last_statement", range(6))
def test_replace_partitions_is_atomic_when_interrupted_between_catalog_changes(
    spark, table, monkeypatch, last_statement
):
    old_rows = [(JANUARY, "A"), (MARCH, "B")]
    new_rows = [(FEBRUARY, "A"), (MARCH, "B")]
    replace_table(create_monthly_df(spark, *old_rows), table, CURATED_LAYOUT)
    original_sql, ddl_statements = spark.sql, []

    def run_sql_or_interrupt(statement):
        if not statement.startswith("SHOW"):
            if len(ddl_statements) == last_statement:
                raise InterruptedError
            ddl_statements.append(statement)
        return original_sql(statement)

    def move_row_to_february():
        replace_partitions(
            create_monthly_df(spark, new_rows[0]),
            table,
            CURATED_LAYOUT,
            [JANUARY, FEBRUARY],
        )

    with monkeypatch.context() as patch, contextlib.suppress(InterruptedError):
        patch.setattr(spark, "sql", run_sql_or_interrupt)
        move_row_to_february()
    assert collect_sorted_rows(read_table(spark, table)) in (old_rows, new_rows)
    move_row_to_february()
    assert collect_sorted_rows(read_table(spark, table)) == new_rows
    assert [entry.name for entry in spark.catalog.listTables(table.split(".")[0])] == [
        "reports"
    ]


def test_replace_partitions_preserves_files_in_other_partitions(spark, tmp_path):
    table = (
        f"{create_namespace(spark, 'spaced_location', str(tmp_path / 'a b'))}.reports"
    )
    replace_table(
        create_monthly_df(spark, (JANUARY, "A"), (FEBRUARY, "B"), (None, "C")),
        table,
        CURATED_LAYOUT,
    )
    files_before = files_by_partition(spark, table)
    replace_partitions(
        create_monthly_df(spark, (MARCH, "D")), table, CURATED_LAYOUT, [FEBRUARY, MARCH]
    )
    assert files_by_partition(spark, table)[str(JANUARY)] == files_before[str(JANUARY)]
    append_rows(
        create_monthly_df(spark, (JANUARY, "E"), (None, "F")), table, CURATED_LAYOUT
    )
    expected = [(None, "C"), (None, "F"), (JANUARY, "A"), (JANUARY, "E"), (MARCH, "D")]
    assert collect_sorted_rows(read_table(spark, table)) == expected


def test_write_splits_skewed_partition_into_sorted_files(spark, table):
    skewed_df = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 100 == 0, JANUARY).otherwise(MARCH).alias("month"),
        (F.col("id") % 7).cast("string").alias("primary_type"),
        F.xxhash64("id").alias("payload"),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        replace_table(skewed_df, table, CURATED_LAYOUT)
    files = files_by_partition(spark, table)
    assert len(files[str(MARCH)]) > 2
    for path in files[str(MARCH)]:
        categories = pq.ParquetFile(path).read()["primary_type"].to_pylist()
        assert categories == sorted(categories)


def test_superseded_dirs_are_listed_but_not_deleted(spark, table):
    replace_table(
        create_monthly_df(spark, (JANUARY, "A"), (MARCH, "B")), table, CURATED_LAYOUT
    )
    files = files_by_partition(spark, table)
    original_dirs = {month: Path(path).parent for month, (path,) in files.items()}
    assert list_superseded_dirs(spark, table) == []
    replace_partitions(
        create_monthly_df(spark, (MARCH, "C")), table, CURATED_LAYOUT, [MARCH]
    )
    assert list_superseded_dirs(spark, table) == [f"file:{original_dirs[str(MARCH)]}"]
    replace_table(create_monthly_df(spark), table, CURATED_LAYOUT)
    superseded_dirs = list_superseded_dirs(spark, table)
    assert (
        len(superseded_dirs) == 2
        and f"file:{original_dirs[str(MARCH)].parent}" in superseded_dirs
    )
    assert all(directory.exists() for directory in original_dirs.values())


def test_replace_table_rejects_managed_table(spark, table):
    spark.range(3).write.saveAsTable(table)
    with pytest.raises(ValueError, match="not an external table"):
        replace_table(spark.range(1), table)
    assert read_table(spark, table).count() == 3


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="not a table"):
        replace_table(spark.range(1), "a; DROP TABLE b")


def test_scratch_dirs_are_under_configured_shared_dir(spark):
    assert UniqueDirectory(spark, "x").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_deletes_only_its_own_namespaces_and_dirs(spark, table, tmp_path):
    data_dir = write_dataset(tmp_path, incidents=[report(id=1)])
    with scratch_scope():
        scratch_namespace = create_scratch_namespace(spark)
        scratch_dir = UniqueDirectory(spark, "x").path
        register_raw_table(spark, data_dir, f"{scratch_namespace}.raw")
        replace_table(read_table(spark, f"{scratch_namespace}.raw"), table)
    assert (
        not spark.catalog.databaseExists(scratch_namespace)
        and not Path(scratch_dir).exists()
    )
    assert (
        read_table(spark, table).count() == read_incidents(spark, data_dir).count() == 1
    )


def test_scratch_scope_deletes_only_its_own_checkpoints(spark):
    def list_checkpoints():
        return set(Path(get_shared_dir(spark)).glob("*/rdd-*"))

    outer_df = materialize(spark.range(3))
    checkpoints_before = list_checkpoints()
    with scratch_scope():
        inner_df = materialize(outer_df.filter("id > 0"))
        assert (
            inner_df.count() == 2 and len(list_checkpoints() - checkpoints_before) == 1
        )
    assert list_checkpoints() <= checkpoints_before and outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
