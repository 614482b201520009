"""Data quality gate that blocks deliveries that would sharply change the published metrics.

A truncated upload or an export with missing coordinates still passes row-level validation. The gate
catches these by comparing aggregate metrics for each delivered year against the published data.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.bounded import partition_values, create_literal_df
from blotter.operators.fields import field
from blotter.plans.deliveries.backfill import (
    parse_delivery_records,
    curate_valid_records,
    is_in_file_years,
    replace_file_years,
)
from blotter.plans.refresh.marts import MartTables, publish_marts
from blotter.sources.landing import (
    EXPORT_GLOB,
    RESEND_GLOB,
    original_file_name,
    file_year,
    land_files,
    read_delivery,
)
from blotter.sources.text_files import read_numbered_lines
from blotter.sources.warehouse import (
    CURATED_LAYOUT,
    read_table,
    replace_table,
    create_scratch_namespace,
)
from blotter.storage import glob_paths, materialize

METRICS = ("records", "located", "arrests", "days")

_INCOMPLETE_UPLOAD_GLOB = "landing/*.csv.tmp"
_DECISION_SCHEMA = (
    "delivery int, file_year int, measure string, before_value long, delivered_value long, "
    "jump boolean, published boolean, after_value long, mart_total long"
)


@dataclass(frozen=True)
class ChangeThresholds:
    """Absolute and relative change thresholds. A metric fails only if it exceeds both."""

    absolute: int = 5
    share: float = 0.2

    def exceeded(self, before: int, after: int) -> bool:
        """Check if a change exceeds both thresholds, using a fraction to avoid float rounding."""
        return abs(after - before) > max(
            self.absolute, Fraction(str(self.share)) * before
        )


class MetricComparison(NamedTuple):
    """The published and delivered values of one metric for one file year."""

    file_year: int | None
    measure: str
    before_value: int
    delivered_value: int
    jump: bool


def validate_and_publish(
    spark: SparkSession,
    pattern: str,
    curated_table: str,
    marts: MartTables,
    thresholds: ChangeThresholds = ChangeThresholds(),
) -> list[MetricComparison]:
    """Replace the delivered file years and refresh the marts if all metrics pass the thresholds.

    A rejected delivery leaves all tables unchanged. Source files are kept in either case, and
    invalid records are excluded.
    """
    lines = read_numbered_lines(spark, pattern)
    lines = lines.withColumn("file_name", original_file_name(F.col("file_name")))
    years = partition_values(lines.withColumn("file_year", file_year()), "file_year")
    incoming = materialize(curate_valid_records(parse_delivery_records(lines)))
    baseline = compute_yearly_metrics(read_table(spark, curated_table), years)
    delivered = compute_yearly_metrics(incoming, years)
    comparisons = [
        MetricComparison(
            *key,
            baseline[key],
            delivered[key],
            thresholds.exceeded(baseline[key], delivered[key]),
        )
        for key in baseline
    ]
    if years and not any(comparison.jump for comparison in comparisons):
        replace_file_years(incoming, curated_table, years)
        publish_marts(spark, curated_table, marts)
    return comparisons


def compute_yearly_metrics(
    curated: DataFrame, years: list[int | None]
) -> dict[tuple[int | None, str], int]:
    """Compute all metrics for the given file years, defaulting to 0 for years with no rows."""
    metric_exprs = [
        F.count("*"),
        F.count(field("x")),
        F.count_if(field("arrest")),
        F.count_distinct("new_date"),
    ]
    totals = (
        curated.filter(is_in_file_years(years))
        .groupBy("file_year")
        .agg(F.array(*metric_exprs))
    )
    metrics_by_year = dict(totals.collect())
    defaults = [0] * len(METRICS)
    return {
        (year, name): value
        for year in years
        for name, value in zip(METRICS, metrics_by_year.get(year, defaults))
    }


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gate's metrics and decisions for the resent years, then for truncated uploads."""
    namespace = create_scratch_namespace(spark)
    curated_table = f"{namespace}.curated"
    marts = MartTables.in_namespace(namespace)
    export_records = parse_delivery_records(read_delivery(spark, data_dir, EXPORT_GLOB))
    replace_table(curate_valid_records(export_records), curated_table, CURATED_LAYOUT)
    publish_marts(spark, curated_table, marts)

    rows = []
    for delivery_no, pattern in enumerate(
        (RESEND_GLOB, _INCOMPLETE_UPLOAD_GLOB), start=1
    ):
        landed_glob = land_files(read_delivery(spark, data_dir, pattern)).all_files
        if not glob_paths(spark, landed_glob):
            continue
        comparisons = validate_and_publish(spark, landed_glob, curated_table, marts)
        published = not any(comparison.jump for comparison in comparisons)
        metrics_after = compute_yearly_metrics(
            read_table(spark, curated_table), [c.file_year for c in comparisons]
        )
        ((mart_total,),) = (
            read_table(spark, marts.category).agg(F.sum("count")).collect()
        )
        rows += [
            (
                delivery_no,
                *c,
                published,
                metrics_after[c.file_year, c.measure],
                mart_total or 0,
            )
            for c in comparisons
        ]
    return create_literal_df(spark, rows, _DECISION_SCHEMA)
