"""A star schema for dashboard tools: one fact per report, with date, offense and place dimensions.

Dimensions are append-only, so surrogate keys saved by a dashboard remain stable. Each load inserts
missing dimension members and then overwrites its own fact partition. Loads are therefore idempotent
and can be retried after a failure without creating duplicates.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.bounded import broadcast_if_small
from blotter.operators.fields import field
from blotter.operators.versions import distinct_inserts
from blotter.sources.datasets import read_incidents, read_updates
from blotter.sources.warehouse import (
    TableLayout,
    append_rows,
    ensure_table,
    read_table,
    replace_partitions,
    create_scratch_namespace,
)
from blotter.storage import UniqueDirectory

# Attribute columns of each dimension. Matching on them is null-safe.
DIMENSIONS = {
    "date": ("new_date",),
    "offense": ("iucr", "primary_type"),
    "place": ("block", "beat", "district", "ward", "community_area"),
}

_MEASURES = ("id", "case_number", "arrest", "domestic")
_KEYS = tuple(f"{name}_key" for name in DIMENSIONS)
_ATTRIBUTES = tuple(name for names in DIMENSIONS.values() for name in names)
_LOAD_LAYOUT = TableLayout("load_no", gather=False)


@dataclass(frozen=True)
class StarSchema:
    """The ``facts`` and ``<dimension>_dimension`` tables in a namespace."""

    namespace: str

    def load(self, reports: DataFrame, load_no: int) -> None:
        """Write the reports to the ``load_no`` fact partition, creating tables as needed."""
        spark = reports.sparkSession
        facts_table = f"{self.namespace}.facts"
        normalized = reports.withColumn("primary_type", field("category"))
        with UniqueDirectory(spark, "facts") as staging:
            facts = typed = staging.store(
                normalized.select(*map(field, (*_MEASURES, *_ATTRIBUTES)))
            )
            for dimension, attributes in DIMENSIONS.items():
                self._add_members(typed.select(*attributes).distinct(), dimension)
                key_lookup = broadcast_if_small(self._keys_by_member(spark, dimension))
                facts = facts.withColumn("member", F.struct(*attributes)).join(
                    key_lookup, "member"
                )
            facts = facts.select(F.lit(load_no).alias("load_no"), *_MEASURES, *_KEYS)
            ensure_table(spark, facts_table, facts.schema, _LOAD_LAYOUT)
            replace_partitions(facts, facts_table, _LOAD_LAYOUT, [load_no])

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all facts joined with their dimension attributes."""
        facts = read_table(spark, f"{self.namespace}.facts")
        for dimension, key in zip(DIMENSIONS, _KEYS):
            facts = facts.join(
                broadcast_if_small(read_table(spark, self._table(dimension))), key
            )
        return facts.select("load_no", *_MEASURES, *_KEYS, *_ATTRIBUTES)

    def _table(self, dimension: str) -> str:
        return f"{self.namespace}.{dimension}_dimension"

    def _keys_by_member(self, spark: SparkSession, dimension: str) -> DataFrame:
        """Return the surrogate key lookup, with attributes in a struct for null-safe joins."""
        members = read_table(spark, self._table(dimension))
        return members.select(
            f"{dimension}_key", F.struct(*DIMENSIONS[dimension]).alias("member")
        )

    def _add_members(self, members: DataFrame, dimension: str) -> None:
        """Append new members with surrogate keys above the current maximum.

        Keys are not consecutive: there are gaps between the ranges assigned by different tasks.
        """
        spark = members.sparkSession
        table = self._table(dimension)
        key = f"{dimension}_key"
        ensure_table(
            spark, table, members.withColumn(key, F.lit(0).cast("long")).schema
        )
        existing = self._keys_by_member(spark, dimension)
        ((max_key,),) = existing.agg(F.max(key)).collect()
        missing = members.withColumn("member", F.struct("*")).join(
            existing, "member", "left_anti"
        )
        surrogate_key = F.monotonically_increasing_id() + (max_key or 0) + 1
        append_rows(missing.withColumn(key, surrogate_key), table)


def incident_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, then the feed's inserts, and return the facts with their dimensions."""
    star = StarSchema(create_scratch_namespace(spark))
    star.load(read_incidents(spark, data_dir), load_no=1)
    star.load(distinct_inserts(read_updates(spark, data_dir)), load_no=2)
    return star.read(spark)
