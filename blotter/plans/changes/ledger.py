"""Incremental maintenance of the two count marts from the change feed.

A ledger records every applied version, with the group keys it increments and those it retracts.
Each batch appends one ledger partition, and each mart stores the last batch it applied as a
high-water mark. Replaying a batch therefore changes no counts, and a mart that lags after a crash
catches up. The ledger is sorted by id, so a batch scans only the id ranges it touches. Old batches
are periodically compacted to the latest entry per report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.batches import publication_batches
from blotter.operators.bounded import broadcast_if_small
from blotter.operators.fields import field
from blotter.operators.id_ranges import build_id_range_filter
from blotter.operators.versions import as_versions, get_latest_versions
from blotter.plans.refresh.marts import MartTables
from blotter.sources.datasets import read_incidents, read_updates
from blotter.sources.warehouse import (
    TableLayout,
    get_partition_dirs,
    read_table,
    replace_partitions,
    replace_table,
    create_scratch_namespace,
    get_table_properties,
)
from blotter.storage import materialize

_BATCH_LAYOUT = TableLayout("batch", ("id",), gather=False)
_LAST_BATCH_PROPERTY = "blotter.last_batch"


def init_ledger(incidents: DataFrame, ledger: str, marts: MartTables) -> None:
    """Initialize the ledger and both marts from a full export, overwriting existing data."""
    replace_table(
        _to_initial_batch(_entries(incidents)),
        ledger,
        _BATCH_LAYOUT,
        {_LAST_BATCH_PROPERTY: "0"},
    )
    for key, mart in marts.by_key.items():
        counts = (
            read_table(incidents.sparkSession, ledger).groupBy(f"counted.{key}").count()
        )
        replace_table(counts, mart, properties={_LAST_BATCH_PROPERTY: "0"})


def append_batch(messages: DataFrame, ledger: str) -> None:
    """Append each report's latest message to the ledger if it is newer than the current version."""
    spark = messages.sparkSession
    batch_id = _get_last_batch(spark, ledger) + 1
    entries = materialize(_entries(messages))
    current_entries = (
        read_table(spark, ledger)
        .filter(build_id_range_filter(entries))
        .join(broadcast_if_small(entries.select("id")), "id", "left_semi")
        .groupBy("id")
        .agg(F.max(F.struct("rank", "counted")).alias("standing"))
    )
    newer_entries = (
        entries.join(current_entries, "id", "left")
        .filter(F.col("standing").isNull() | (F.col("rank") > F.col("standing.rank")))
        .withColumns(
            {"taken_back": F.col("standing.counted"), "batch": F.lit(batch_id)}
        )
    )
    replace_partitions(
        newer_entries,
        ledger,
        _BATCH_LAYOUT,
        [batch_id],
        {_LAST_BATCH_PROPERTY: str(batch_id)},
    )


def update_marts(spark: SparkSession, ledger: str, marts: MartTables) -> None:
    """Apply pending ledger batches to each mart."""
    last_batch = _get_last_batch(spark, ledger)
    entries = read_table(spark, ledger)
    for key, mart in marts.by_key.items():
        pending = entries.filter(
            F.col("batch").between(_get_last_batch(spark, mart) + 1, last_batch)
        )
        counts = (
            read_table(spark, mart)
            .unionByName(_count_deltas(pending, key))
            .groupBy(key)
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") != 0)
        )
        replace_table(counts, mart, properties={_LAST_BATCH_PROPERTY: str(last_batch)})


def compact_ledger(
    spark: SparkSession, ledger: str, marts: MartTables, max_batches: int = 24
) -> None:
    """Compact the batches applied to both marts into batch 0 once they exceed ``max_batches``."""
    last_applied = min(_get_last_batch(spark, mart) for mart in marts.by_key.values())
    batches = [
        batch
        for batch in map(int, get_partition_dirs(spark, ledger))
        if 0 < batch <= last_applied
    ]
    if len(batches) <= max_batches:
        return
    latest_entries = (
        read_table(spark, ledger)
        .filter(F.col("batch") <= last_applied)
        .groupBy("id")
        .agg(F.max(F.struct("rank", "counted")).alias("standing"))
        .select("id", "standing.*")
    )
    replace_partitions(
        _to_initial_batch(latest_entries), ledger, _BATCH_LAYOUT, [0, *batches]
    )


def incremental_count_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both count marts from the export, then apply the change feed in quarterly batches."""
    namespace = create_scratch_namespace(spark)
    ledger = f"{namespace}.ledger"
    marts = MartTables.in_namespace(namespace)
    init_ledger(read_incidents(spark, data_dir), ledger, marts)
    for batch in publication_batches(read_updates(spark, data_dir), "quarter"):
        append_batch(batch, ledger)
        update_marts(spark, ledger, marts)
        compact_ledger(spark, ledger, marts)
    return marts.read(spark)


def _entries(df: DataFrame) -> DataFrame:
    group_keys = F.when(~F.col("deleted"), F.struct("primary_type", field("new_date")))
    return get_latest_versions(as_versions(df), ["date_text", "primary_type"]).select(
        "id",
        F.struct("updated_at", "update_id").alias("rank"),
        group_keys.alias("counted"),
    )


def _to_initial_batch(entries: DataFrame) -> DataFrame:
    null_keys = F.lit(None).cast(entries.schema["counted"].dataType)
    return entries.withColumns(
        {"taken_back": null_keys, "batch": F.lit(0)}
    ).repartitionByRange("id")


def _count_deltas(entries: DataFrame, key: str) -> DataFrame:
    deltas = F.stack(F.lit(2), "counted", F.lit(1), "taken_back", F.lit(-1))
    return (
        entries.select(deltas.alias("groups", "count"))
        .filter(F.col("groups").isNotNull())
        .select(f"groups.{key}", "count")
    )


def _get_last_batch(spark: SparkSession, table: str) -> int:
    return int(get_table_properties(spark, table)[_LAST_BATCH_PROPERTY])
