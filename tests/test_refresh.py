"""Test the daily refresh job and its stages. All malformed records are synthetic."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from blotter.operators.dating import with_dates
from blotter.plans.refresh import daily
from blotter.plans.refresh.curate import build_curated_tables, read_slice
from blotter.plans.refresh.daily import (
    RefreshTables,
    reconcile_row_counts,
    refresh_from_lines,
    run_refresh,
)
from blotter.plans.refresh.load import load_raw_table
from blotter.plans.refresh.marts import (
    MartTables,
    publish_all_counts,
    publish_category_totals,
)
from blotter.plans.refresh.retention import VersionedRefresh
from blotter.plans.refresh.tables import preview_limit
from blotter.sources import packs
from blotter.sources.connectors import ExternalWarehouse
from blotter.sources.datasets import read_incidents
from blotter.sources.warehouse import (
    list_retained_versions,
    read_table,
    replace_table,
    stage_table,
    list_superseded_dirs,
)
from blotter.storage import get_shared_dir
from tests.support import (
    HEADER,
    csv_line,
    get_dataset_dir,
    make_delivery_rows,
    files_by_partition,
    make_df,
    generate_reports,
    get_physical_plan,
    report,
    collect_sorted_rows,
    measure_shuffle_bytes,
    write_csv,
)

INITIAL_REPORTS = [
    report(datetime(2020, 1, 5), id=1, primary_type="THEFT"),
    report(datetime(2020, 2, 5), id=2, primary_type="ARSON"),
]
REFRESH_REPORTS = [report(datetime(2020, 2, 6), id=3, primary_type="Theft")] * 2 + [
    report()
]
EXPECTED_REFRESHED_MARTS = [
    ("category", None, None, 1),
    ("category", "Theft", None, 2),
    ("daily", None, None, 1),
    ("daily", None, date(2020, 2, 6), 2),
]


@pytest.fixture
def tables(spark, namespace, tmp_path):
    """Return refresh tables populated with the previous day's export."""
    tables = RefreshTables.in_namespace(namespace)
    write_csv(tmp_path / "yesterday" / "a.csv", INITIAL_REPORTS)
    run_refresh(spark, f"{tmp_path}/yesterday/*.csv", tables)
    return tables


@pytest.fixture
def today(tmp_path):
    write_csv(tmp_path / "today" / "a.csv", REFRESH_REPORTS)
    return f"{tmp_path}/today/*.csv"


def collect_table_rows(spark, tables):
    return [
        collect_sorted_rows(read_table(spark, table))
        for table in tables.by_stage.values()
    ]


def inject_build_failures(monkeypatch, table, times):
    failed_attempts = []

    def flaky_stage_table(df, name, *args):
        if name == table and len(failed_attempts) < times:
            failed_attempts.append(name)
            raise OSError("storage is away")
        return stage_table(df, name, *args)

    monkeypatch.setattr(daily, "stage_table", flaky_stage_table)


def test_refresh_replaces_all_previous_data(spark, tables, today):
    run_refresh(spark, today, tables)
    assert collect_sorted_rows(tables.marts.read(spark)) == EXPECTED_REFRESHED_MARTS
    assert "2020-01-01" not in files_by_partition(spark, tables.curated)
    assert read_table(spark, tables.curated).columns[:3] == ["new_date", "month", "id"]


def test_malformed_record_leaves_tables_unchanged(spark, tables, tmp_path):
    rows_before = collect_table_rows(spark, tables)
    malformed_lines = {
        "bad_shape": "1,2",
        "bad_number": csv_line(report(latitude="north")),
        "bad_date": csv_line(report(date_text="02/30/2020 01:00:00 AM")),
    }
    for error_code, line in malformed_lines.items():
        write_csv(tmp_path / error_code / "a.csv", REFRESH_REPORTS, [line])
        with pytest.raises(Exception, match=error_code):
            run_refresh(spark, f"{tmp_path}/{error_code}/*.csv", tables)
    assert collect_table_rows(spark, tables) == rows_before


def test_header_only_input_produces_empty_tables(spark, tables, tmp_path):
    write_csv(tmp_path / "empty.csv", [])
    run_refresh(spark, f"{tmp_path}/*.csv", tables)
    assert {
        row[1:] for row in collect_sorted_rows(reconcile_row_counts(spark, tables))
    } == {(0, 0)}


def test_rejects_input_below_row_count_threshold(spark, tables, tmp_path):
    rows_before = collect_table_rows(spark, tables)
    write_csv(tmp_path / "half.csv", REFRESH_REPORTS[:1])
    with pytest.raises(ValueError, match="only 1 rows"):
        run_refresh(spark, f"{tmp_path}/*.csv", tables, min_share=0.9)
    assert collect_table_rows(spark, tables) == rows_before
    assert len(run_refresh(spark, f"{tmp_path}/*.csv", tables, min_share=0.5)) == 4


def test_retries_stage_after_transient_failure(spark, tables, today, monkeypatch):
    inject_build_failures(monkeypatch, tables.curated, times=1)
    run_refresh(spark, today, tables)
    assert collect_sorted_rows(tables.marts.read(spark)) == EXPECTED_REFRESHED_MARTS


def test_restart_runs_only_unfinished_stages(spark, tables, today, monkeypatch):
    inject_build_failures(monkeypatch, tables.marts.daily, times=2)
    with pytest.raises(OSError):
        run_refresh(spark, today, tables, run_id="tuesday")
    curated_files = files_by_partition(spark, tables.curated)

    assert run_refresh(spark, today, tables, run_id="tuesday") == ["daily"]
    assert run_refresh(spark, today, tables, run_id="tuesday") == []
    assert files_by_partition(spark, tables.curated) == curated_files
    assert collect_sorted_rows(tables.marts.read(spark)) == EXPECTED_REFRESHED_MARTS


def test_landing_files_are_deleted_only_on_success(spark, namespace):
    def refresh(line):
        lines_df = make_df(
            spark, make_delivery_rows({"in/a.csv": [HEADER, line]}), "landing_lines"
        )
        refresh_from_lines(lines_df, "in/*.csv", RefreshTables.in_namespace(namespace))

    def list_landing_dirs():
        return set(Path(get_shared_dir(spark)).glob("landing-*"))

    dirs_before = list_landing_dirs()
    refresh(csv_line(REFRESH_REPORTS[0]))
    assert list_landing_dirs() == dirs_before
    with pytest.raises(Exception, match="bad_shape"):
        refresh("1,2")
    assert len(list_landing_dirs() - dirs_before) == 1


def test_unmatched_glob_leaves_tables_unchanged(spark, tables):
    files = {
        name: [HEADER, csv_line(row)]
        for name, row in zip(["a.csv", "b/c.csv", "d/e/f.csv"], REFRESH_REPORTS)
    }
    lines_df = make_df(
        spark,
        make_delivery_rows({**files, "b/notes.txt": ["no", "record"]}),
        "landing_lines",
    )
    rows_before = collect_table_rows(spark, tables)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh_from_lines(lines_df, "d/*.csv", tables)
    with pytest.raises(ValueError, match="only 1 rows"):
        refresh_from_lines(lines_df, "*/*.csv", tables, min_share=0.9)
    assert collect_table_rows(spark, tables) == rows_before
    refresh_from_lines(lines_df, "**.csv", tables)
    assert collect_sorted_rows(tables.marts.read(spark)) == EXPECTED_REFRESHED_MARTS
    refresh_from_lines(lines_df, "d/*.csv", tables, allow_no_files=True)
    assert tables.marts.read(spark).isEmpty()


def test_count_jobs_overwrite_external_warehouse_tables(spark, tmp_path):
    warehouse = ExternalWarehouse("orc", {"compression": "zlib"})
    curated_path, category_path, daily_path, totals_path = (
        f"{tmp_path}/{name}" for name in "abcd"
    )
    marts = MartTables(category_path, daily_path)
    for reports in (INITIAL_REPORTS, REFRESH_REPORTS):
        warehouse.overwrite(with_dates(make_df(spark, reports)), curated_path)
        publish_all_counts(
            spark, warehouse, curated_path, marts, totals_path, f"{tmp_path}/staging"
        )
    assert collect_sorted_rows(marts.read(spark, warehouse)) == EXPECTED_REFRESHED_MARTS
    assert collect_sorted_rows(warehouse.read(spark, totals_path)) == [
        (None, 1),
        ("Theft", 2),
    ]
    assert list(Path(totals_path).glob("*.zlib.orc"))


@pytest.mark.parametrize(("retention", "kept"), [(0, [4]), (2, [3, 4])])
def test_retention_deletes_only_expired_versions_owned_by_job(
    spark, tables, retention, kept
):
    job = VersionedRefresh(spark, tables.raw, tables.curated, retention)
    dirs_by_day = {}
    for day in range(1, 5):
        staged = job.run(make_df(spark, [report(id=day)]), date(2023, 1, day))
        dirs_by_day[day] = [
            Path(urlparse(version.folder).path) for version in staged.values()
        ]
    for table in (tables.raw, tables.curated):
        assert len(list_superseded_dirs(spark, table)) == 1
    with pytest.raises(Exception, match="invalid time"):
        job.run(make_df(spark, [report(date_text="someday")]), date(2024, 1, 1))

    assert all(
        path.exists() == (day in kept)
        for day in dirs_by_day
        for path in dirs_by_day[day]
    )
    for table in (tables.raw, tables.curated):
        versions = list_retained_versions(spark, table)
        assert {
            day.day: read_table(spark, versions[day]).first().id for day in versions
        } == {day: day for day in kept}
        assert collect_sorted_rows(read_table(spark, table).select("id")) == [(4,)]


def test_packed_refresh_reduces_shuffle_bytes_by_more_than_half(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(packs, "PACKED_FROM_BYTES", 100_000)
    reports_df = generate_reports(spark, 30_000)
    job = VersionedRefresh(spark, f"{namespace}.raw", f"{namespace}.curated")
    baseline_bytes = measure_shuffle_bytes(
        spark, with_dates(reports_df).repartition("month").toArrow
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: job.run(reports_df, date(2023, 1, 1)))
        < baseline_bytes / 2
    )
    assert collect_sorted_rows(
        read_table(spark, f"{namespace}.curated")
    ) == collect_sorted_rows(with_dates(reports_df))
    assert [*map(len, files_by_partition(spark, f"{namespace}.curated").values())] == [
        1,
        1,
        1,
    ]


def test_invalid_timestamps_load_but_fail_curation_without_changing_tables(
    spark, namespace, tmp_path
):
    dated_table = f"{namespace}.dated"
    curated_table = f"{namespace}.curated"
    replace_table(make_df(spark, INITIAL_REPORTS), f"{namespace}.raw")
    build_curated_tables(spark, namespace, "raw", dated_table, curated_table)
    write_csv(tmp_path / "a.csv", [report(date_text="someday")])
    load_raw_table(spark, f"{tmp_path}/*.csv", f"{namespace}.raw")
    with pytest.raises(Exception, match="invalid time: someday"):
        build_curated_tables(spark, namespace, "raw", dated_table, curated_table)
    assert collect_sorted_rows(read_table(spark, dated_table)) == collect_sorted_rows(
        read_table(spark, curated_table)
    )
    assert collect_sorted_rows(read_table(spark, dated_table).select("id")) == [
        (1,),
        (2,),
    ]


def test_read_slice_prunes_month_partitions(spark, tables):
    (pruned_file,) = files_by_partition(spark, tables.curated)["2020-01-01"]
    Path(pruned_file).write_text("made unreadable for the test")
    slice_df = read_slice(
        spark, tables.curated, date(2020, 2, 5), date(2020, 3, 1), ["ARSON", "THEFT"]
    )
    assert collect_sorted_rows(slice_df.select("id")) == [(2,)]
    assert "In(primary_type, [ARSON,THEFT])" in get_physical_plan(slice_df)


def test_publish_totals_ignores_and_preserves_existing_staging_files(
    spark, namespace, tmp_path
):
    target_table = f"{namespace}.totals"
    replace_table(make_df(spark, REFRESH_REPORTS), f"{namespace}.raw")
    replace_table(spark.range(5), target_table)
    make_df(spark, INITIAL_REPORTS).groupBy("primary_type").count().write.parquet(
        f"{tmp_path}/staging"
    )
    files_before = set((tmp_path / "staging").iterdir())
    publish_category_totals(
        spark, f"{namespace}.raw", target_table, f"{tmp_path}/staging"
    )
    assert collect_sorted_rows(read_table(spark, target_table)) == [
        (None, 1),
        ("Theft", 2),
    ]
    assert set((tmp_path / "staging").iterdir()) == files_before


def test_preview_returns_100_unmodified_rows(spark):
    preview_df = preview_limit(spark, get_dataset_dir("sf0.001"))
    assert preview_df.count() == 100
    assert preview_df.exceptAll(
        read_incidents(spark, get_dataset_dir("sf0.001"))
    ).isEmpty()
