"""Tests for CSV reading, validation and landing. All malformed lines are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from blotter.plans.refresh.shards import read_year_shards, write_year_shards
from blotter.schema import INCIDENT_COLUMNS
from blotter.session import session_settings
from blotter.sources.csv_records import Dialect, parse_records, read_reports, scan_csv
from blotter.sources.landing import original_file_name, land_files, file_name_matches
from blotter.sources.text_files import read_numbered_lines, read_record_lines
from blotter.storage import glob_paths
from tests.support import (
    HEADER,
    csv_line,
    make_delivery_rows,
    make_df,
    get_physical_plan,
    report,
    collect_sorted_rows,
    write_csv,
)

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def text_reports_strategy(alphabet: str):
    text_strategy = st.none() | st.text(alphabet, min_size=1, max_size=6)
    row_strategy = st.builds(
        report,
        id=st.none() | st.integers(-(2**63), 2**63 - 1),
        case_number=text_strategy,
        description=text_strategy,
        incident_year=st.sampled_from([2001, 2002]),
        latitude=st.none() | st.floats(allow_nan=False, allow_infinity=False),
        location_text=text_strategy,
    )
    return st.lists(row_strategy, min_size=30, max_size=60)


def to_sorted_tuples(reports) -> list[tuple]:
    return collect_sorted_rows(
        [row[column] for column in INCIDENT_COLUMNS] for row in reports
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(text_reports_strategy('",\\ #a\r\x00é😀\uffff'))
def test_parse_records_round_trips_csv_writer_output(spark, reports):
    lines_df = make_df(
        spark,
        make_delivery_rows({"a.csv": list(map(csv_line, reports))}),
        "landing_lines",
    )
    valid_df = parse_records(lines_df).filter("fault IS NULL")
    assert collect_sorted_rows(valid_df.select(*INCIDENT_COLUMNS)) == to_sorted_tuples(
        reports
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(text_reports_strategy('",\\ #a\r\n\t\x00é😀'))
def test_year_shards_round_trip_all_values(spark, tmp_path_factory, reports):
    output_dir = str(tmp_path_factory.mktemp("shards"))
    write_year_shards(make_df(spark, reports), output_dir)
    assert collect_sorted_rows(
        read_year_shards(spark, output_dir).drop("shard_year")
    ) == to_sorted_tuples(reports)


def test_write_year_shards_overwrites_only_requested_years(spark, tmp_path):
    def make_reports_df(*years):
        return make_df(spark, [report(id=year, incident_year=year) for year in years])

    (tmp_path / "notes.txt").write_text("kept")
    write_year_shards(make_reports_df(2001, 2002, 2003), str(tmp_path))
    write_year_shards(
        make_reports_df(2001, 2001, 2003, 2004), str(tmp_path), range(2001, 2003)
    )
    shard_years_df = read_year_shards(spark, str(tmp_path)).select("shard_year")
    assert collect_sorted_rows(shard_years_df) == [(2001,), (2001,), (2003,)]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_parse_records_reports_first_validation_error(spark):
    expected = {
        "," * 21: None,
        '1,"' + 'x"",' * 50_000 + '"' + "," * 20: None,
        "," * 20: "bad_shape",
        " ": "bad_shape",
        'x,"open' + "," * 20: "bad_shape",
        "," * 21 + '"open': "bad_shape",
        '1,a"b' + "," * 20: "bad_shape",
        "x,,never" + "," * 19: "bad_number",
        "9223372036854775808" + "," * 21: "bad_number",
        "," * 19 + "NaN,,": "bad_number",
        "1,,never" + "," * 19: "bad_date",
    }
    lines_df = make_df(
        spark, make_delivery_rows({"a.csv": list(expected)}), "landing_lines"
    )
    assert (
        dict(parse_records(lines_df).select("line_text", "fault").collect()) == expected
    )


def test_read_fails_on_invalid_value_in_unselected_column(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [report(id=1), report(id=2, longitude="west")])
    with pytest.raises(Exception, match=r"bad_number in .*a\.csv"):
        read_reports(spark, f"{tmp_path}/*.csv").select("id").count()


def test_scan_csv_accepts_any_value_but_rejects_malformed_lines(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [report(id="seven")])
    write_csv(tmp_path / "b.csv", [report(id=1)], ["2,cut,off"])
    assert collect_sorted_rows(scan_csv(spark, f"{tmp_path}/a.csv").select("id")) == [
        ("seven",)
    ]
    with pytest.raises(Exception, match=r"bad_shape in .*b\.csv: 2,cut,off"):
        scan_csv(spark, f"{tmp_path}/*.csv").count()


def test_headers_are_dropped_in_jvm_regardless_of_file_packing(spark, tmp_path):
    for report_id in range(12):
        write_csv(tmp_path / f"{report_id}.csv", [report(id=report_id)])
    packing_conf = {
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.maxPartitionNum": "2",
    }
    with session_settings(spark, packing_conf):
        reports_df = read_reports(spark, f"{tmp_path}/*.csv")
        assert "Python" not in get_physical_plan(reports_df)
        assert collect_sorted_rows(reports_df.select("id").coalesce(1)) == [
            (report_id,) for report_id in range(12)
        ]


def test_reads_custom_csv_dialect(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"1|'a|''b'" + b"|" * 20 + b'"c"\r\n')
    reports_df = read_reports(spark, str(tmp_path), Dialect("|", "'", header=False))
    assert collect_sorted_rows(
        reports_df.select("id", "case_number", "location_text")
    ) == [(1, "a|'b", '"c"')]


def test_missing_input_files_raise_unless_allowed(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_reports(spark, f"{tmp_path}/*.csv")
    assert read_reports(spark, f"{tmp_path}/*.csv", allow_no_files=True).count() == 0


def test_line_numbers_are_preserved_when_files_are_split_and_packed(spark, tmp_path):
    files = {
        "long.csv": ["same" if i % 9 == 0 else f"line {i}" for i in range(400)],
        "blank_header.csv": ["", "first", "", " "],
        "short.csv": ["same", "same"],
    }
    for file_name, lines in files.items():
        (tmp_path / file_name).write_bytes("\r\n".join(lines).encode())
    file_name = F.substring_index("file_name", "/", -1)
    with session_settings(spark, SMALL_SPLIT_CONF):
        numbered_lines = collect_sorted_rows(
            read_numbered_lines(spark, str(tmp_path)).withColumn("file_name", file_name)
        )
        records = collect_sorted_rows(
            read_record_lines(spark, str(tmp_path)).withColumn("file_name", file_name)
        )
    assert numbered_lines == collect_sorted_rows(
        line.values() for line in make_delivery_rows(files)
    )
    assert records == collect_sorted_rows(
        (file_name, text)
        for file_name, line_no, text in numbered_lines
        if line_no > 1 and text
    )


def test_land_files_splits_large_file_into_ordered_chunks_with_headers(spark):
    records = [f"record {i:02}" for i in range(25)]
    files = {
        "in/deep/a b.csv": ["own", *records],
        "top.csv": [HEADER, "x"],
        "in/c.txt": ["y"],
    }
    landing_dir = land_files(
        make_df(spark, make_delivery_rows(files)[::-1], "landing_lines"),
        lines_per_piece=10,
    )

    chunk_paths = sorted(glob_paths(spark, landing_dir.pattern("in/deep/*.csv")))
    chunk_lines = [
        spark.read.text(path, wholetext=True).first().value.splitlines()
        for path in chunk_paths
    ]
    assert chunk_lines == [
        ["own", *records[:9]],
        [HEADER, *records[9:19]],
        [HEADER, *records[19:]],
    ]
    file_names_df = read_record_lines(spark, landing_dir.pattern("*/*.csv")).select(
        original_file_name(F.col("file_name"))
    )
    assert collect_sorted_rows(file_names_df) == [("in/deep/a b.csv",)] * 25 + [
        ("top.csv",)
    ]
    for glob, expected_count in {"**.csv": 26, "in/**.csv": 25, "t**.csv": 1}.items():
        assert (
            read_record_lines(spark, landing_dir.pattern(glob)).count()
            == expected_count
        )
    landing_dir.clear()
    assert not glob_paths(spark, landing_dir.root.path)


def test_single_star_glob_does_not_match_subdirectories(spark):
    file_names = ["in/a.csv", "in/sub/a.csv", "in/a.csv.tmp", "in/axcsv", "bin/a.csv"]
    lines_df = make_df(
        spark, make_delivery_rows(dict.fromkeys(file_names, ["x"])), "landing_lines"
    )
    assert collect_sorted_rows(
        lines_df.filter(file_name_matches("in/*.csv")).select("file_name")
    ) == [("in/a.csv",)]
    assert lines_df.filter(file_name_matches("**.csv")).count() == 3
