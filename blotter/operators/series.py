"""Gap-filled count series, built after aggregation so the date range bounds their length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.bounded import CALENDAR_DAYS, collect_at_most
from blotter.operators.fields import select_typed_fields


def fill_gaps(
    counts: DataFrame, keys: Sequence[str], step: str, steps: range
) -> DataFrame:
    """Add zero-filled rows so that every key has a row for each of ``steps``.

    ``counts`` must have at most one row per key and step, and none outside ``steps``. Each row is
    exploded over the gap to the next one, avoiding both a calendar table and a second scan.
    """
    window = Window.partitionBy(*keys).orderBy(step)
    first_step = F.when(F.lag(step).over(window).isNull(), steps.start).otherwise(
        F.col(step)
    )
    last_step = F.lead(step, default=steps.stop).over(window) - 1
    exploded = counts.withColumns(
        {"_first": first_step, "_last": last_step}
    ).withColumn("_step", F.explode(F.sequence("_first", "_last")))
    measures = [
        F.when(F.col("_step") == F.col(step), F.col(name)).otherwise(0).alias(name)
        for name in counts.columns
        if name not in (*keys, step)
    ]
    return exploded.select(*keys, F.col("_step").alias(step), *measures)


def count_series(incidents: DataFrame, key: str, step: str, steps: range) -> DataFrame:
    """Return the report ``count`` at each of ``steps`` for every key with reports in that range."""
    rows = select_typed_fields(incidents, [step], [key]).filter(
        F.col(step).between(steps[0], steps[-1])
    )
    return fill_gaps(rows.groupBy(key, step).count(), [key], step, steps)


def explode_steps(df: DataFrame, step: str, steps: range) -> DataFrame:
    """Repeat every row once for each of ``steps``."""
    return df.withColumn(step, F.explode(F.sequence(F.lit(steps[0]), F.lit(steps[-1]))))


def collect_daily_totals(counts: DataFrame) -> dict[int, int]:
    """Collect the total ``count`` for each ``day_number`` present, sorted by day."""
    totals = collect_at_most(
        counts.groupBy("day_number").sum("count"), CALENDAR_DAYS, "days"
    )
    return dict(sorted(totals))
