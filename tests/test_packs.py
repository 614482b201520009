"""Test large partitioned writes that shuffle rows in packed batches. All data is synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.operators.dating import with_dates
from blotter.session import session_settings
from blotter.sources import packs
from blotter.sources.warehouse import (
    CURATED_LAYOUT,
    append_rows,
    read_table,
    replace_table,
)
from tests.support import (
    files_by_partition,
    make_df,
    generate_reports,
    report,
    collect_sorted_rows,
)

COMPRESSION_CODEC_KEY = "spark.sql.parquet.compression.codec"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def table(namespace, monkeypatch):
    monkeypatch.setattr(packs, "PACKED_FROM_BYTES", 0)
    return f"{namespace}.reports"


def test_packed_write_preserves_nulls_duplicates_and_extreme_values(spark, table):
    # The invalid UTF-8 bytes are synthetic test data.
    df = spark.sql(
        """SELECT * FROM VALUES
        (DATE'0001-01-01', '', double('-0.0'), -9223372036854775808, TIMESTAMP_NTZ'1582-10-10'),
        (DATE'9999-12-01', string(X'FF00'), double('NaN'), 1, TIMESTAMP_NTZ'2020-03-08 02:30:00'),
        (NULL, ' é😀', double('Infinity'), 9223372036854775807, TIMESTAMP_NTZ'9999-12-31 23:59:59'),
        (NULL, NULL, NULL, NULL, NULL) AS odd(month, primary_type, pack, key, updated_at)"""
    ).withColumns({"deleted": F.col("key") > 0, "size": F.length("primary_type")})

    def collect_as_hex(input_df):
        return collect_sorted_rows(
            input_df.select([F.hex(F.col(name).cast("string")) for name in df.columns])
        )

    assert packs.should_pack(df)
    replace_table(df.limit(0), table, CURATED_LAYOUT)
    append_rows(df.union(df), table, CURATED_LAYOUT)
    assert read_table(spark, table).dtypes == df.dtypes
    assert collect_as_hex(read_table(spark, table)) == collect_as_hex(df.union(df))


def test_large_input_is_packed_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(packs, "_BUFFER_BYTES", 4000)
    monkeypatch.setattr(packs, "_PACK_ROWS", 70)
    arrow_table = pa.table({"id": range(1000), "month": [None, 1, 1, 2] * 250})
    packed_batches = list(packs._pack_batches(arrow_table.to_batches(100), place=1))
    unpacked_batches = list(packs._unpack_batches(packed_batches))
    assert len(packed_batches) == 4 and max(map(len, unpacked_batches)) == 70
    keys = [{key} for batch in packed_batches for key in batch["key"].to_pylist()]
    assert [set(batch["month"].to_pylist()) for batch in unpacked_batches] == keys
    assert collect_sorted_rows(
        pa.Table.from_batches(unpacked_batches)
    ) == collect_sorted_rows(arrow_table)


def test_packed_write_splits_skewed_partition_into_sorted_files(spark, table):
    skewed_df = generate_reports(spark, 20_000).withColumn(
        "month", F.lit(date(2020, 3, 1))
    )
    with session_settings(spark, {ADVISORY_PARTITION_SIZE_KEY: "600k"}):
        replace_table(skewed_df, table, CURATED_LAYOUT)
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "600k"
    (files,) = files_by_partition(spark, table).values()
    categories_per_file = [
        pq.ParquetFile(path).read()["primary_type"].to_pylist() for path in files
    ]
    assert len(files) > 2 and sum(map(len, categories_per_file)) == 20_000
    assert all(categories == sorted(categories) for categories in categories_per_file)


def test_packed_write_error_includes_invalid_timestamp(spark, table):
    with pytest.raises(Exception, match="invalid time: someday"):
        replace_table(
            with_dates(make_df(spark, [report(date_text="someday")])),
            table,
            CURATED_LAYOUT,
        )


def test_nested_columns_fall_back_to_row_shuffle(spark, table):
    df = spark.sql(
        "SELECT DATE'2020-03-01' AS month, 'A' AS primary_type, array(1) AS codes"
    )
    assert not packs.should_pack(df)
    replace_table(df, table, CURATED_LAYOUT)
    assert collect_sorted_rows(read_table(spark, table)) == collect_sorted_rows(df)


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, table):
    def write_and_get_codec():
        replace_table(spark.range(1, numPartitions=1), table)
        ((path,),) = files_by_partition(spark, table).values()
        return pq.read_metadata(path).row_group(0).column(0).compression

    with session_settings(spark, {COMPRESSION_CODEC_KEY: "snappy"}):
        assert write_and_get_codec() == "SNAPPY"
        spark.conf.unset(COMPRESSION_CODEC_KEY)
        assert write_and_get_codec() == "ZSTD"
        assert spark.conf.get(COMPRESSION_CODEC_KEY, None) is None
