from datetime import date, datetime
from pathlib import Path

import pytest

from blotter.operators import bounded
from blotter.plans.changes import current
from blotter.plans.changes.current import (
    CurrentTables,
    merge_messages,
    init_from_export,
)
from blotter.plans.changes.ledger import (
    update_marts,
    compact_ledger,
    init_ledger,
    append_batch,
)
from blotter.plans.refresh.marts import MartTables
from blotter.schema import INCIDENT_COLUMNS
from blotter.session import session_settings
from blotter.sources import packs
from blotter.sources.warehouse import read_table
from tests.support import (
    files_by_partition,
    make_df,
    generate_reports,
    message,
    report,
    collect_sorted_rows,
    measure_shuffle_bytes,
    format_export_time,
)

JANUARY, FEBRUARY, MARCH = (datetime(2020, month, 1) for month in (1, 2, 3))


def make_update_timestamp(day):
    return format_export_time(datetime(2023, 1, day))


SNAPSHOT_REPORTS = [
    report(JANUARY, id=1, primary_type="THEFT", updated_on=make_update_timestamp(5)),
    report(FEBRUARY, id=2, primary_type="ARSON", updated_on=make_update_timestamp(5)),
    report(FEBRUARY, primary_type="FRAUD"),
]
PARTITION_CHANGE_MESSAGE = message(
    10,
    "update",
    at=MARCH,
    id=1,
    primary_type="ARSON",
    updated_on=make_update_timestamp(6),
)
DELETE_MESSAGE = message(11, "delete", id=2, updated_on=make_update_timestamp(8))


def create_updates_df(spark, *messages):
    return make_df(spark, messages, "incident_updates")


@pytest.fixture
def tables(spark, namespace):
    tables = CurrentTables.in_namespace(namespace)
    init_from_export(make_df(spark, SNAPSHOT_REPORTS), tables)
    return tables


def get_current_ids(spark, tables):
    return [
        row[0]
        for row in collect_sorted_rows(read_table(spark, tables.current).select("id"))
    ]


def test_date_change_moves_report_without_rewriting_other_partitions(spark, tables):
    files_before = files_by_partition(spark, tables.current)
    updates_df = create_updates_df(
        spark, PARTITION_CHANGE_MESSAGE, message(12, "insert"), message(12, "insert")
    )
    assert set(merge_messages(updates_df, tables)) == {JANUARY.date(), MARCH.date()}
    files_after = files_by_partition(spark, tables.current)
    assert set(files_after) == {"2020-02-01", "2020-03-01"}
    assert files_after["2020-02-01"] == files_before["2020-02-01"]

    assert merge_messages(updates_df, tables) == []
    assert collect_sorted_rows(
        read_table(spark, tables.unidentified).select("update_id")
    ) == [(None,), (12,)]


def test_only_newer_update_restores_previously_deleted_report(spark, tables):
    merge_messages(create_updates_df(spark, DELETE_MESSAGE), tables)
    merge_messages(
        create_updates_df(
            spark, message(20, "update", id=2, updated_on=make_update_timestamp(7))
        ),
        tables,
    )
    assert get_current_ids(spark, tables) == [1]
    merge_messages(
        create_updates_df(
            spark, message(3, "update", id=2, updated_on=make_update_timestamp(9))
        ),
        tables,
    )
    assert get_current_ids(spark, tables) == [1, 2]


@pytest.mark.parametrize("broadcast_bytes", [bounded.BROADCAST_BYTES, 0])
def test_non_conflicting_rows_are_not_shuffled_by_id(
    spark, namespace, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(packs, "PACKED_FROM_BYTES", 0)
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", broadcast_bytes)
    tables = CurrentTables.in_namespace(namespace)
    export_df = generate_reports(spark, 30_000).union(make_df(spark, SNAPSHOT_REPORTS))
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, export_df.repartition("id").toArrow
    )
    updates_df = create_updates_df(spark, PARTITION_CHANGE_MESSAGE, DELETE_MESSAGE)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: init_from_export(export_df, tables))
        < full_shuffle_bytes / 2
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: merge_messages(updates_df, tables))
        < full_shuffle_bytes / 2
    )
    assert get_current_ids(spark, tables) == [0, 1, *range(3, 30_000)]


def test_merge_preserves_unchanged_rows_on_id_hash_collision(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(bounded, "_SIEVE_WORDS", 1)
    tables = CurrentTables.in_namespace(namespace)
    unchanged_reports = [report(JANUARY, id=-i) for i in range(500)]
    latest_report = report(MARCH, id=3, updated_on=make_update_timestamp(2))
    duplicate_reports = [
        report(JANUARY, id=3, updated_on=make_update_timestamp(1)),
        latest_report,
        latest_report,
    ]
    init_from_export(
        make_df(spark, SNAPSHOT_REPORTS + unchanged_reports + duplicate_reports), tables
    )
    merge_messages(
        create_updates_df(spark, PARTITION_CHANGE_MESSAGE, DELETE_MESSAGE), tables
    )
    current_df = read_table(spark, tables.current).select(*INCIDENT_COLUMNS)
    assert collect_sorted_rows(current_df) == collect_sorted_rows(
        make_df(spark, [*unchanged_reports, latest_report, PARTITION_CHANGE_MESSAGE])
    )


def test_interrupted_merge_completes_on_retry(spark, tables, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(current, "append_rows", raise_interrupted)
        merge_messages(create_updates_df(spark, DELETE_MESSAGE), tables)
    merge_messages(create_updates_df(spark, DELETE_MESSAGE), tables)
    merge_messages(
        create_updates_df(
            spark, message(20, "update", id=2, updated_on=make_update_timestamp(7))
        ),
        tables,
    )
    assert get_current_ids(spark, tables) == [1]


def test_marts_apply_retractions_and_pending_batches_idempotently(spark, namespace):
    ledger = f"{namespace}.ledger"
    marts = MartTables.in_namespace(namespace)
    expected = [("category", "ARSON", None, 1), ("daily", None, date(2020, 3, 1), 1)]
    init_ledger(make_df(spark, SNAPSHOT_REPORTS), ledger, marts)
    append_batch(create_updates_df(spark, DELETE_MESSAGE), ledger)
    append_batch(
        create_updates_df(
            spark,
            PARTITION_CHANGE_MESSAGE,
            message(20, "update", id=2, updated_on=make_update_timestamp(7)),
        ),
        ledger,
    )
    update_marts(spark, ledger, marts)
    assert collect_sorted_rows(marts.read(spark)) == expected

    append_batch(
        create_updates_df(spark, DELETE_MESSAGE, PARTITION_CHANGE_MESSAGE), ledger
    )
    for _ in range(2):
        update_marts(spark, ledger, marts)
    assert collect_sorted_rows(marts.read(spark)) == expected


def test_batch_skips_ledger_files_without_matching_ids(spark, namespace):
    ledger = f"{namespace}.ledger"
    marts = MartTables.in_namespace(namespace)
    export_df = make_df(
        spark, [report(id=report_id, primary_type="THEFT") for report_id in range(4000)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        init_ledger(export_df, ledger, marts)
    _, *middle_files, _ = sorted(files_by_partition(spark, ledger)["0"])
    assert middle_files
    for path in map(Path, middle_files):
        # Corrupt the row data so reading it fails, leaving the footer and its statistics intact.
        content = path.read_bytes()
        path.write_bytes(content[:4] + bytes(200) + content[204:])
    append_batch(
        create_updates_df(
            spark,
            DELETE_MESSAGE,
            message(12, "delete", id=3999, updated_on=make_update_timestamp(8)),
        ),
        ledger,
    )
    update_marts(spark, ledger, marts)
    assert collect_sorted_rows(read_table(spark, marts.category)) == [("THEFT", 3998)]


def test_compaction_preserves_tombstones_and_pending_batches(spark, namespace):
    ledger = f"{namespace}.ledger"
    marts = MartTables.in_namespace(namespace)
    init_ledger(make_df(spark, SNAPSHOT_REPORTS), ledger, marts)
    append_batch(create_updates_df(spark, DELETE_MESSAGE), ledger)
    update_marts(spark, ledger, marts)
    append_batch(create_updates_df(spark, PARTITION_CHANGE_MESSAGE), ledger)
    compact_ledger(spark, ledger, marts, max_batches=0)
    assert collect_sorted_rows(read_table(spark, ledger).select("batch", "id")) == [
        (0, 1),
        (0, 2),
        (2, 1),
    ]
    append_batch(
        create_updates_df(
            spark, message(20, "update", id=2, updated_on=make_update_timestamp(7))
        ),
        ledger,
    )
    update_marts(spark, ledger, marts)
    assert collect_sorted_rows(read_table(spark, marts.category)) == [("ARSON", 1)]
