"""Test that streams match a single run despite out-of-order input, restarts and batch replay."""

import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.equivalent_sql import equivalent_sql
from blotter.sources.datasets import read_dataset, stream_dataset
from blotter.sources.warehouse import read_table
from blotter.streaming.counts import start_sliding_counts
from blotter.streaming.episodes import start_episodes
from blotter.streaming.followups import read_matched_reports, start_followups
from blotter.streaming.ingest import (
    read_ingested_reports,
    read_message_log,
    read_quarantined_lines,
    start_file_ingest,
    start_message_log,
)
from blotter.streaming.running import StreamRun
from blotter.streaming.upserts import read_current_reports, start_upserts
from tests.awkward import write_edge_case_dataset
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    files_by_partition,
    message,
    report,
    collect_sorted_rows,
    write_csv,
)

NUM_BATCHES = 3


class StreamTestHarness:
    """Write a source table in batches and run a streaming query to completion after each."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.run = StreamRun(str(folder / "progress"))

    def deliver(self, table: str, batch, start_query) -> None:
        source_dir = self.folder / f"{table}.parquet"
        source_dir.mkdir(exist_ok=True)
        pq.write_table(batch, source_dir / f"{len(list(source_dir.iterdir()))}.parquet")
        start_query(
            stream_dataset(self.spark, str(self.folder), table), self.run
        ).awaitTermination()

    def forget_last_commit(self) -> None:
        """Simulate a crash by switching to a copy of the checkpoint without its last commit."""
        checkpoint_dir = Path(self.run.checkpoint)
        last_commit = max(
            path.name for path in (checkpoint_dir / "commits").glob("[0-9]*")
        )

        def ignore_last_commit(folder, _names):
            return (
                [last_commit, f".{last_commit}.crc"]
                if Path(folder).name == "commits"
                else []
            )

        self.run = StreamRun(
            shutil.copytree(
                checkpoint_dir, f"{checkpoint_dir}-crashed", ignore=ignore_last_commit
            )
        )

    def replay(self, table: str, start_query) -> None:
        arrow_table = pq.read_table(f"{self.data_dir}/{table}.parquet")
        shuffled_indices = random.Random(1).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        for batch_index in range(NUM_BATCHES):
            self.deliver(
                table,
                arrow_table.take(shuffled_indices[batch_index::NUM_BATCHES]),
                start_query,
            )
            if batch_index == 1:
                self.forget_last_commit()

    def expect(self, query_name: str, result) -> None:
        assert_matches_sql(result, equivalent_sql()[query_name], self.data_dir)


@pytest.fixture
def feed(spark, tmp_path, tmp_path_factory):
    data_dir = write_edge_case_dataset(
        tmp_path_factory.mktemp("data"), invalid_times=True, seed=3
    )
    return StreamTestHarness(spark, data_dir, tmp_path)


def test_sliding_counts(spark, feed, namespace):
    table = f"{namespace}.windows"
    codes_df = read_dataset(spark, feed.data_dir, "offense_codes")
    feed.replay(
        "incident_updates",
        lambda df, run: start_sliding_counts(df, codes_df, table, run),
    )
    feed.expect("stream_district_windows", read_table(spark, table))


def test_message_log(spark, feed, tmp_path):
    log_dir = str(tmp_path / "log")
    feed.replay("incident_updates", lambda df, run: start_message_log(df, log_dir, run))
    expected_df = read_dataset(spark, feed.data_dir, "incident_updates").distinct()
    assert collect_sorted_rows(read_message_log(spark, log_dir)) == collect_sorted_rows(
        expected_df
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_upserts(spark, feed, namespace):
    table = f"{namespace}.versions"
    feed.replay("incident_updates", lambda df, run: start_upserts(df, table, run, 2))
    columns = ["id", "update_id", "case_number", "primary_type", "arrest", "new_date"]
    feed.expect(
        "stream_current_incidents", read_current_reports(spark, table).select(columns)
    )


def test_upsert_batch_does_not_read_or_rewrite_compacted_files(spark, feed, namespace):
    table = f"{namespace}.versions"

    def process_update(update_id):
        batch = make_arrow_table(
            "incident_updates", [message(update_id, "update", id=1)]
        )
        feed.deliver(
            "incident_updates", batch, lambda df, run: start_upserts(df, table, run, 2)
        )

    process_update(1)
    process_update(2)
    assert collect_sorted_rows(
        read_table(spark, table).select("update_id", "tier")
    ) == [(2, "compacted")]
    compacted_files = files_by_partition(spark, table)["compacted"]
    for path in compacted_files:
        Path(path).write_text("made unreadable for the test")
    process_update(3)
    assert files_by_partition(spark, table)["compacted"] == compacted_files
    assert collect_sorted_rows(
        read_table(spark, table).filter("tier = 'recent'").select("update_id")
    ) == [(3,)]


def test_followups(spark, feed, namespace):
    table = f"{namespace}.followups"
    feed.replay("incident_updates", lambda df, run: start_followups(df, table, run))
    feed.expect("stream_arrest_followups", read_matched_reports(spark, table))


def test_episodes(spark, feed, namespace):
    table = f"{namespace}.episodes"
    feed.replay("incidents", lambda df, run: start_episodes(df, table, run))
    feed.expect(
        "stream_block_episodes",
        read_table(spark, table).filter("count > 1").drop("year"),
    )


def test_late_report_merges_episodes_across_years_without_rewriting_other_partitions(
    spark, feed, namespace
):
    table = f"{namespace}.episodes"

    def process_reports(*timestamps):
        batch = make_arrow_table(
            "incidents", [report(ts, block="A") for ts in timestamps]
        )
        feed.deliver("incidents", batch, lambda df, run: start_episodes(df, table, run))

    start_ts = datetime(2019, 12, 29)
    end_ts = datetime(2020, 1, 4)
    isolated_ts = datetime(2022, 6, 1)
    process_reports(start_ts, end_ts, isolated_ts)
    files_before = files_by_partition(spark, table)
    process_reports(datetime(2020, 1, 1))
    expected = [
        ("A", start_ts, end_ts, 3, 2020),
        ("A", isolated_ts, isolated_ts, 1, 2022),
    ]
    assert collect_sorted_rows(read_table(spark, table)) == expected
    assert files_by_partition(spark, table)["2022"] == files_before["2022"]


def test_landing_files_are_ingested_exactly_once(spark, feed, tmp_path):
    output_dir = str(tmp_path / "ingested")

    def ingest(file_name, report_id, extra_lines=()):
        write_csv(tmp_path / "in" / file_name, [report(id=report_id)] * 2, extra_lines)
        start_file_ingest(
            spark, f"{tmp_path}/in/*.csv", output_dir, feed.run
        ).awaitTermination()

    # The truncated line is synthetic test data.
    ingest("a.csv", 1, ["cut,off"])
    ingest("b.csv.tmp", 2)
    feed.forget_last_commit()
    ingest("c.csv", 3)
    assert collect_sorted_rows(
        read_ingested_reports(spark, output_dir).select("id")
    ) == [(1,), (1,), (3,), (3,)]
    assert collect_sorted_rows(
        read_quarantined_lines(spark, output_dir).drop("file_name")
    ) == [("bad_shape", "cut,off")]
