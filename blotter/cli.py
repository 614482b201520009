"""Command-line interface with one subcommand per schedulable job.

Each handler takes a SparkSession. Its keyword-only parameters become the command's options, and its
docstring becomes the help text. It may return an exit status.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from blotter.plans.changes.current import (
    CurrentTables,
    merge_messages,
    init_from_export,
)
from blotter.plans.dashboards.star import StarSchema
from blotter.plans.deliveries.audit import audit_files
from blotter.plans.deliveries.backfill import backfill_years, load_delivery
from blotter.plans.deliveries.compaction import compact_table
from blotter.plans.deliveries.gate import ChangeThresholds, validate_and_publish
from blotter.plans.deliveries.quarantine import load_sound_records
from blotter.plans.refresh.curate import build_curated_tables
from blotter.plans.refresh.daily import (
    STAGES,
    RefreshTables,
    reconcile_row_counts,
    run_refresh,
)
from blotter.plans.refresh.load import load_raw_table
from blotter.plans.refresh.marts import (
    MartTables,
    publish_category_totals,
    publish_marts,
)
from blotter.plans.refresh.shards import write_year_shards
from blotter.plans.refresh.tables import PREVIEW_ROWS
from blotter.queries import QUERIES
from blotter.schema import DATASET_SCHEMAS, EXPORT_YEARS
from blotter.session import build_session
from blotter.sources.connectors import CATALOG, ExternalWarehouse, Warehouse
from blotter.sources.csv_records import Dialect
from blotter.sources.text_files import read_numbered_lines
from blotter.sources.warehouse import (
    create_namespace,
    read_table,
    replace_table,
    list_superseded_dirs,
)
from blotter.storage import materialize, scratch_scope
from blotter.streaming.ingest import start_file_ingest
from blotter.streaming.running import StreamRun

_COMMAND_HANDLERS: dict[str, Callable[..., int | None]] = {}
_log = logging.getLogger("blotter")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, reusing the active session if there is one."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    uses_catalog = any(options.get(name) for name in ("namespace", "table", "curated"))
    if (
        uses_catalog
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        _log.warning(
            "the catalog is in memory: table names are forgotten when this command ends"
        )
    return _COMMAND_HANDLERS[command](spark, **options) or 0


def _register_command(name: str) -> Callable[[Callable], Callable]:
    return lambda handler: _COMMAND_HANDLERS.setdefault(name, handler)


@_register_command("refresh")
def _refresh(
    spark: SparkSession,
    *,
    files: str,
    namespace: str,
    location: str | None = None,
    run_id: str | None = None,
    last_stage: str = STAGES[-1],
    min_share: float = 0.0,
) -> None:
    """Rebuild the raw table, the curated table and both count tables from CSV files."""
    tables = RefreshTables.in_namespace(create_namespace(spark, namespace, location))
    run_refresh(
        spark, files, tables, run_id=run_id, last_stage=last_stage, min_share=min_share
    )
    if last_stage == STAGES[-1]:
        reconcile_row_counts(spark, tables).show()


@_register_command("export-years")
def _export_years(
    spark: SparkSession,
    *,
    table: str,
    destination: str,
    first_year: int = EXPORT_YEARS[0],
    last_year: int = EXPORT_YEARS[-1],
) -> None:
    """Write a table's reports as one CSV shard per year."""
    write_year_shards(
        read_table(spark, table), destination, range(first_year, last_year + 1)
    )


@_register_command("load")
def _load(
    spark: SparkSession,
    *,
    files: str,
    table: str,
    separator: str = ",",
    quote: str = '"',
    header: bool = True,
) -> None:
    """Overwrite the raw table from CSV files; any malformed record fails the load."""
    load_raw_table(spark, files, table, Dialect(separator, quote, header))


@_register_command("preview")
def _preview(spark: SparkSession, *, table: str, rows: int = PREVIEW_ROWS) -> None:
    """Show the first rows of a table."""
    read_table(spark, table).show(rows)


@_register_command("curate")
def _curate(
    spark: SparkSession, *, namespace: str, table: str, dated: str, curated: str
) -> None:
    """Rebuild the dated and curated tables from a raw table."""
    build_curated_tables(spark, namespace, table, dated, curated)


@_register_command("publish-marts")
def _publish_marts(
    spark: SparkSession,
    *,
    curated: str,
    by_category: str,
    by_day: str,
    warehouse: str | None = None,
) -> None:
    """Rebuild the category and daily count marts from the curated table."""
    publish_marts(
        spark, curated, MartTables(by_category, by_day), _parse_warehouse(warehouse)
    )


@_register_command("category-totals")
def _category_totals(
    spark: SparkSession,
    *,
    table: str,
    target: str,
    staging: str,
    namespace: str | None = None,
    warehouse: str | None = None,
) -> None:
    """Rebuild a table of category counts from a raw table, using a staging directory."""
    source = f"{namespace}.{table}" if namespace else table
    publish_category_totals(spark, source, target, staging, _parse_warehouse(warehouse))


@_register_command("load-star")
def _load_star(
    spark: SparkSession, *, table: str, namespace: str, load_no: int
) -> None:
    """Load a table's reports into a namespace's star schema as one numbered batch."""
    StarSchema(create_namespace(spark, namespace)).load(
        read_table(spark, table), load_no
    )


@_register_command("audit")
def _audit(spark: SparkSession, *, files: str) -> int:
    """Show the CSV files that would fail a refresh, and exit with status 1 if there are any."""
    invalid_df = materialize(
        audit_files(read_numbered_lines(spark, files)).filter("NOT loadable")
    )
    invalid_count = invalid_df.count()
    invalid_df.orderBy("file_name").show(invalid_count, truncate=False)
    return int(invalid_count > 0)


@_register_command("salvage")
def _salvage(spark: SparkSession, *, files: str, table: str, quarantine: str) -> None:
    """Load the valid records from corrupt CSV files and quarantine the invalid lines."""
    load_sound_records(read_numbered_lines(spark, files), table, quarantine)


@_register_command("backfill")
def _backfill(
    spark: SparkSession,
    *,
    files: str,
    curated: str,
    quarantine: str,
    first_delivery: bool = False,
) -> None:
    """Overwrite the redelivered file years in a table initialised with --first-delivery."""
    load_fn = load_delivery if first_delivery else backfill_years
    load_fn(read_numbered_lines(spark, files), curated, quarantine)


@_register_command("gate")
def _validate_and_publish(
    spark: SparkSession,
    *,
    files: str,
    curated: str,
    by_category: str,
    by_day: str,
    max_change: int = ChangeThresholds.absolute,
    max_share: float = ChangeThresholds.share,
) -> int:
    """Backfill and refresh marts, or list any yearly changes over the thresholds and exit 1."""
    marts = MartTables(by_category, by_day)
    thresholds = ChangeThresholds(max_change, max_share)
    breaches = [
        c
        for c in validate_and_publish(spark, files, curated, marts, thresholds)
        if c.jump
    ]
    for row in breaches:
        print(
            f"{row.file_year} {row.measure}: {row.before_value} -> {row.delivered_value}"
        )
    return int(bool(breaches))


@_register_command("merge")
def _merge(
    spark: SparkSession, *, messages: str, namespace: str, export: str | None = None
) -> None:
    """Merge Parquet change messages into the current reports; initialise them with --export."""
    tables = CurrentTables.in_namespace(namespace)
    if export:
        init_from_export(read_table(spark, export), tables)
    merge_messages(
        spark.read.schema(DATASET_SCHEMAS["incident_updates"]).parquet(messages), tables
    )


@_register_command("compact")
def _compact(spark: SparkSession, *, table: str) -> None:
    """Compact the small files of a table partitioned by month."""
    print(f"compacted {len(compact_table(spark, table))} months")


@_register_command("superseded")
def _list_superseded(spark: SparkSession, *, table: str) -> None:
    """List the directories a table no longer references, for storage cleanup."""
    for directory in list_superseded_dirs(spark, table):
        print(directory)


@_register_command("ingest")
def _ingest(
    spark: SparkSession,
    *,
    files: str,
    folder: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Append new CSV files to a curated directory; with --interval, run continuously."""
    start_file_ingest(
        spark, files, folder, StreamRun(checkpoint, interval)
    ).awaitTermination()


@_register_command("query")
def _run_query(
    spark: SparkSession,
    *,
    name: str,
    data: str,
    table: str | None = None,
    output: str | None = None,
) -> None:
    """Run a predefined query and show the result, overwrite a table or write a new directory."""
    with scratch_scope():
        result_df = QUERIES[name](spark, data)
        if table:
            replace_table(result_df, table)
        elif output:
            result_df.write.parquet(output)
        else:
            result_df.show()


def _parse_warehouse(config_json: str | None) -> Warehouse:
    """Parse a JSON data source config (format, options, table_option); default to the catalog."""
    return ExternalWarehouse(**json.loads(config_json)) if config_json else CATALOG


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blotter", description="Jobs on police incident reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, handler in _COMMAND_HANDLERS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for param in inspect.signature(handler).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                command.add_argument(
                    f"--{param.name.replace('_', '-')}", **_argparse_kwargs(param)
                )
    return parser


def _argparse_kwargs(param: inspect.Parameter) -> dict:
    kwargs = (
        {"required": True}
        if param.default is param.empty
        else {"default": param.default}
    )
    if param.annotation is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    choices = {"name": QUERIES, "last_stage": STAGES}.get(param.name)
    arg_type = param.annotation if param.annotation in (int, float) else str
    return {
        **kwargs,
        "type": arg_type,
        "choices": choices,
        "metavar": param.name.upper(),
    }
