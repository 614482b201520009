"""Test every CLI command, chained as a scheduler would run them. The malformed line is synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from blotter.cli import main
from blotter.queries import QUERIES
from blotter.sources.warehouse import read_table
from blotter.streaming.ingest import read_ingested_reports
from tests.support import (
    make_arrow_table,
    get_dataset_dir,
    message,
    report,
    collect_sorted_rows,
    write_csv,
)

REPORTS = [
    report(datetime(2020, month, 1), id=month, primary_type="THEFT", incident_year=2020)
    for month in (1, 2)
]


@pytest.fixture
def run(spark, namespace, tmp_path):
    """Return a CLI runner that expands ``@`` to the namespace and ``~`` to a temporary directory."""
    write_csv(tmp_path / "in" / "incidents_2020_00.csv", REPORTS)
    write_csv(tmp_path / "again" / "incidents_2020_00.csv", REPORTS[:1], ["cut,off"])
    return lambda command: main(
        command.replace("@", namespace).replace("~", str(tmp_path)).split()
    )


def test_refresh_resumes_partial_run(run, capsys):
    run(
        "refresh --files ~/in/*.csv --namespace @_new --location ~/w --run-id a --last-stage raw"
    )
    assert (
        run("refresh --files ~/gone/*.csv --namespace @_new --run-id a --min-share .9")
        == 0
    )
    assert "|category|1|2|" in capsys.readouterr().out.replace(" ", "")


def test_pipeline_stages_run_individually(spark, run, namespace, tmp_path, capsys):
    for _ in range(2):
        run("load --files ~/in/*.csv --table @.raw")
    run("curate --namespace @ --table raw --dated @.dated --curated @.curated")
    run("preview --table @.curated --rows 1")
    run("compact --table @.curated")
    run("publish-marts --curated @.curated --by-category @.categories --by-day @.days")
    run(
        "category-totals --namespace @ --table raw --target @.totals --staging ~/staging"
    )
    run("export-years --table @.raw --destination ~/out --first-year 2020")
    run("superseded --table @.raw")
    for table in ("categories", "totals"):
        assert collect_sorted_rows(read_table(spark, f"{namespace}.{table}")) == [
            ("THEFT", 2)
        ]
    assert (tmp_path / "out" / "shard_year=2020").is_dir()
    stdout = capsys.readouterr().out
    assert stdout.count("THEFT") == stdout.count("raw.versions/") == 1


def test_commands_handle_malformed_delivery(spark, run, namespace, tmp_path):
    assert run("audit --files ~/in/*.csv") == 0
    assert run("audit --files ~/again/*.csv") == 1
    run("salvage --files ~/again/*.csv --table @.salvaged --quarantine @.set_aside")
    run(
        "backfill --files ~/in/*.csv --curated @.curated --quarantine @.faulty --first-delivery"
    )
    run("backfill --files ~/again/*.csv --curated @.curated --quarantine @.faulty")
    run("ingest --files ~/again/*.csv --folder ~/ingested --checkpoint ~/progress")
    for table in ("salvaged", "curated"):
        assert collect_sorted_rows(
            read_table(spark, f"{namespace}.{table}").select("id")
        ) == [(1,)]
    assert collect_sorted_rows(
        read_table(spark, f"{namespace}.set_aside").select("line_no")
    ) == [(3,)]
    assert read_ingested_reports(spark, f"{tmp_path}/ingested").count() == 1


def test_quality_gate_enforces_max_change(spark, run, namespace, capsys):
    run(
        "backfill --files ~/in/*.csv --curated @.curated --quarantine @.faulty --first-delivery"
    )
    gate_command = "gate --files ~/again/*.csv --curated @.curated --by-category @.kinds --by-day @.days"
    assert run(f"{gate_command} --max-change 0") == 1
    assert "2020 records: 2 -> 1" in capsys.readouterr().out
    assert run(gate_command) == 0
    run("load-star --table @.curated --namespace @ --load-no 7")
    assert collect_sorted_rows(
        read_table(spark, f"{namespace}.facts").select("load_no", "id")
    ) == [(7, 1)]


def test_publishes_counts_to_external_warehouse(spark, run, tmp_path):
    run(
        f"query --name derive_date_columns --data {get_dataset_dir('sf0.001')} --output ~/curated"
    )
    warehouse_option = '--warehouse {"format":"parquet"}'
    run(
        f"publish-marts --curated ~/curated --by-category ~/kinds --by-day ~/days {warehouse_option}"
    )
    run(
        f"category-totals --table ~/curated --target ~/totals --staging ~/staging {warehouse_option}"
    )
    for table in ("kinds", "days", "totals"):
        counts = pq.read_table(tmp_path / table)["count"].to_pylist()
        assert sum(counts) == len(pq.read_table(tmp_path / "curated"))


def test_merge_applies_cdc_messages_to_export(spark, run, namespace, tmp_path):
    delete_messages = make_arrow_table("incident_updates", [message(1, "delete", id=1)])
    pq.write_table(delete_messages, tmp_path / "feed.parquet")
    run("load --files ~/in/*.csv --table @.raw")
    run("merge --messages ~/feed.parquet --namespace @ --export @.raw")
    assert collect_sorted_rows(
        read_table(spark, f"{namespace}.reports").select("id")
    ) == [(2,)]


def test_queries_are_listed_and_run_by_name(spark, run, namespace, tmp_path, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    run(
        f"query --name preview_limit --data {get_dataset_dir('sf0.001')} --output ~/preview"
    )
    assert len(pq.read_table(tmp_path / "preview")) == 100
    run(
        f"query --name preview_limit --data {get_dataset_dir('sf0.001')} --table @.preview"
    )
    assert read_table(spark, f"{namespace}.preview").count() == 100
    with pytest.raises(SystemExit):
        run("query --name unheard_of --data ~")
