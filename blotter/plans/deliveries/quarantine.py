"""Load a delivery's valid records and quarantine the invalid ones for repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.fields import with_pushdown_barrier, field
from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.csv_records import parse_records
from blotter.sources.landing import ALL_CSV_GLOB, is_record, read_delivery
from blotter.sources.warehouse import (
    TableLayout,
    read_table,
    replace_table,
    create_scratch_namespace,
    stage_table,
)

_LINEAGE_COLUMNS = ("file_name", "line_no")
_VALIDITY_LAYOUT = TableLayout("faulty", gather=False)


def load_sound_records(
    lines: DataFrame, loaded_table: str, quarantine_table: str
) -> None:
    """Overwrite the loaded table with valid records and the quarantine table with invalid lines.

    Lines are parsed once, in a staging write partitioned by validity. The valid partition is
    published as is, and the invalid lines are copied to quarantine with their failure reasons.
    """
    is_invalid = F.col("fault").isNotNull()
    records = with_pushdown_barrier(
        parse_records(lines.filter(is_record())), ["fault"]
    ).select(
        *_LINEAGE_COLUMNS,
        *INCIDENT_COLUMNS,
        "fault",
        F.when(is_invalid, F.col("line_text")).alias("raw_line"),
        is_invalid.alias("faulty"),
    )
    staged = stage_table(records, loaded_table, _VALIDITY_LAYOUT)
    invalid_records = (
        staged.read().filter("faulty").select(*_LINEAGE_COLUMNS, "fault", "raw_line")
    )
    replace_table(invalid_records, quarantine_table)
    staged.partition("false", [*_LINEAGE_COLUMNS, *INCIDENT_COLUMNS]).publish(
        loaded_table
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's load status, with the failure reason and raw line if quarantined."""
    namespace = create_scratch_namespace(spark)
    loaded_table = f"{namespace}.loaded"
    quarantine_table = f"{namespace}.quarantine"
    lines = read_delivery(spark, data_dir, ALL_CSV_GLOB)
    load_sound_records(lines, loaded_table, quarantine_table)
    loaded = read_table(spark, loaded_table).select(
        *_LINEAGE_COLUMNS,
        F.lit("loaded").alias("status"),
        "id",
        "primary_type",
        field("new_date"),
    )
    quarantined = read_table(spark, quarantine_table).withColumnRenamed(
        "fault", "status"
    )
    return loaded.unionByName(quarantined, allowMissingColumns=True)
