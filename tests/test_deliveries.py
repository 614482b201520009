"""Tests for reruns and partial overwrites of loaded tables. All malformed lines are synthetic."""

from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest

from blotter.operators.dating import with_dates
from blotter.plans.deliveries.backfill import backfill_years, load_delivery
from blotter.plans.deliveries.compaction import compact_table
from blotter.plans.deliveries.gate import ChangeThresholds, validate_and_publish
from blotter.plans.deliveries.quarantine import load_sound_records
from blotter.plans.refresh.marts import MartTables, publish_marts
from blotter.sources.warehouse import (
    CURATED_LAYOUT,
    StagedTable,
    append_rows,
    read_table,
    replace_table,
)
from tests.support import (
    HEADER,
    csv_line,
    make_delivery_rows,
    files_by_partition,
    make_df,
    report,
    collect_sorted_rows,
    write_csv,
)


def make_csv_record(report_id, year, month):
    return csv_line(report(datetime(year, month, 9), id=report_id))


def create_landing_lines_df(spark, files):
    files_with_headers = {
        file_name: [HEADER, *records] for file_name, records in files.items()
    }
    return make_df(spark, make_delivery_rows(files_with_headers), "landing_lines")


def test_rerun_overwrites_target_and_quarantine_tables(spark, namespace):
    target_table = f"{namespace}.loaded"
    quarantine_table = f"{namespace}.quarantine"
    load_sound_records(
        create_landing_lines_df(
            spark, {"a.csv": ['1,"open', make_csv_record(2, 2020, 1)]}
        ),
        target_table,
        quarantine_table,
    )
    assert collect_sorted_rows(
        read_table(spark, target_table).select("line_no", "id")
    ) == [(3, 2)]
    load_sound_records(
        create_landing_lines_df(spark, {"b.csv": ["cut"]}),
        target_table,
        quarantine_table,
    )
    assert read_table(spark, target_table).isEmpty()
    assert collect_sorted_rows(read_table(spark, quarantine_table)) == [
        ("b.csv", 2, "bad_shape", "cut")
    ]


def test_backfill_rewrites_only_affected_month_partitions(spark, namespace):
    curated_table = f"{namespace}.curated"
    quarantine_table = f"{namespace}.quarantine"
    initial_files = {
        "incidents_2019_00.csv": [
            make_csv_record(1, 2019, 5),
            make_csv_record(2, 2019, 12),
            "old cut",
        ],
        "incidents_2020_00.csv": [
            make_csv_record(3, 2019, 12),
            make_csv_record(4, 2020, 1),
            "replaced cut",
        ],
    }
    load_delivery(
        create_landing_lines_df(spark, initial_files), curated_table, quarantine_table
    )
    files_before = files_by_partition(spark, curated_table)
    backfill_df = create_landing_lines_df(
        spark, {"incidents_2020_00.csv": [make_csv_record(5, 2020, 2), "new cut"]}
    )
    for _ in range(2):
        backfill_years(backfill_df, curated_table, quarantine_table)
        assert collect_sorted_rows(read_table(spark, curated_table).select("id")) == [
            (1,),
            (2,),
            (5,),
        ]
        quarantined_df = read_table(spark, quarantine_table).select("raw_line")
        assert collect_sorted_rows(quarantined_df) == [("new cut",), ("old cut",)]
    files_after = files_by_partition(spark, curated_table)
    assert set(files_after) == {"2019-05-01", "2019-12-01", "2020-02-01"}
    assert files_after["2019-05-01"] == files_before["2019-05-01"]


def test_validation_blocks_change_above_threshold_and_publishes_at_threshold(
    spark, namespace, tmp_path
):
    curated_table = f"{namespace}.curated"
    marts = MartTables.in_namespace(namespace)
    initial_files = {
        "incidents_2019_00.csv": [make_csv_record(1, 2019, 5)] * 50,
        "loose.csv": [make_csv_record(2, 2020, 1)],
    }
    load_delivery(
        create_landing_lines_df(spark, initial_files),
        curated_table,
        f"{namespace}.quarantine",
    )
    publish_marts(spark, curated_table, marts)
    state_before = files_by_partition(spark, curated_table), collect_sorted_rows(
        marts.read(spark)
    )

    def submit_delivery(row_count):
        write_csv(
            tmp_path / f"{row_count}/incidents_2019_00.csv",
            [report(datetime(2019, 6, 1))] * row_count,
        )
        write_csv(tmp_path / f"{row_count}/other.csv", [])
        comparisons = validate_and_publish(
            spark,
            f"{tmp_path}/{row_count}",
            curated_table,
            marts,
            ChangeThresholds(5, 0.2),
        )
        return [comparison[:4] for comparison in comparisons if comparison.jump]

    assert submit_delivery(39) == [(2019, "records", 50, 39)]
    assert (
        files_by_partition(spark, curated_table),
        collect_sorted_rows(marts.read(spark)),
    ) == state_before
    assert len(list((tmp_path / "39").iterdir())) == 2
    assert submit_delivery(40) == []
    assert collect_sorted_rows(read_table(spark, marts.daily)) == [
        (date(2019, 6, 1), 40)
    ]


@pytest.fixture
def fragmented(spark, namespace):
    """Create a table with one January file and three each in the February and null partitions."""
    table = f"{namespace}.curated"
    replace_table(
        with_dates(make_df(spark, [report(datetime(2020, 1, 1))])),
        table,
        CURATED_LAYOUT,
    )
    for category in "CAB":
        rows = [
            report(occurred_at, primary_type=category)
            for occurred_at in (datetime(2020, 2, 1), None)
        ]
        append_rows(with_dates(make_df(spark, rows)), table, CURATED_LAYOUT)
    return table


def test_compaction_merges_and_clusters_only_fragmented_partitions(spark, fragmented):
    rows_before = collect_sorted_rows(read_table(spark, fragmented))
    files_before = files_by_partition(spark, fragmented)
    assert set(compact_table(spark, fragmented)) == {date(2020, 2, 1), None}
    files_after = files_by_partition(spark, fragmented)
    (february_file,) = files_after["2020-02-01"]
    assert pq.ParquetFile(february_file).read()["primary_type"].to_pylist() == [
        "A",
        "B",
        "C",
    ]
    assert files_after["2020-01-01"] == files_before["2020-01-01"]
    assert collect_sorted_rows(read_table(spark, fragmented)) == rows_before
    assert compact_table(spark, fragmented) == []


def test_compaction_detects_small_files_in_partition_with_large_file(spark, fragmented):
    long_description = Random(0).randbytes(10**5).hex()
    large_rows = [
        report(datetime(2020, month, 1), description=long_description)
        for month in (1, 2)
    ]
    append_rows(with_dates(make_df(spark, large_rows)), fragmented, CURATED_LAYOUT)
    compacted_partitions = compact_table(spark, fragmented, small_file_bytes=15_000)
    assert set(compacted_partitions) == {date(2020, 2, 1), None}


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, fragmented, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    rows_before = collect_sorted_rows(read_table(spark, fragmented))
    monkeypatch.setattr(StagedTable, "publish", raise_interrupted)
    with pytest.raises(InterruptedError):
        compact_table(spark, fragmented)
    assert collect_sorted_rows(read_table(spark, fragmented)) == rows_before
