"""Emerging clusters: the space-time permutation scan of Kulldorff et al. (PLoS Medicine, 2005).

The scan scores every cylinder, that is, every combination of a circle and a recent period. A
circle's expected share of a period's reports equals its share over the whole study, which controls
for purely spatial and purely temporal variation. To correct for multiple testing, the scan is
repeated on Monte Carlo replicas in which the report dates are randomly permuted.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geometry import (
    explode_neighbour_indexes,
    grid_cell,
    squared_length,
)
from blotter.functions.times import day_from_number, day_number
from blotter.operators.bounded import (
    collect_at_most,
    materialize_for_join,
    create_literal_df,
)
from blotter.operators.fields import select_typed_fields
from blotter.operators.series import explode_steps, collect_daily_totals
from blotter.sources.datasets import read_incidents
from blotter.storage import materialize, materialize_with_metrics

_CELL_KEYS = ["cell_x", "cell_y"]
_CLUSTER_SCHEMA = (
    "cluster_rank int, x long, y long, radius_feet int, first_day date, last_day date, "
    "observed long, expected double, relative_risk double, score double, p_value double"
)

# There is one cylinder per cell, radius and period, so only a very large grid reaches this limit.
_MAX_CYLINDERS = 2_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ScanSettings:
    """Scan parameters. Radii are in cells; a circle includes the cells whose centres it covers."""

    cell_feet: int = 1000
    radii: tuple[int, ...] = (0, 1, 2, 3)
    period_days: tuple[int, ...] = (7, 14, 28, 56)
    study_days: int = 728
    replicas: int = 99
    significance: float = 0.05
    clusters: int | None = None
    seed: int = 0


def detect_emerging_clusters(
    incidents: DataFrame,
    last_day: date | None = None,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return the top-scoring cluster ending on ``last_day``, plus any other significant clusters.

    Clusters are ordered by descending score and do not overlap. ``last_day`` defaults to the date
    of the latest report. ``score`` is the log likelihood ratio, and ``p_value`` is the probability
    that permuted dates produce a score at least as high anywhere on the grid.
    """
    daily_counts = materialize(
        select_typed_fields(incidents, ["day_number", "x", "y"])
        .groupBy("day_number", *grid_cell(settings.cell_feet))
        .count()
    )
    last_day = last_day or day_from_number(
        max(collect_daily_totals(daily_counts), default=0)
    )
    age_days = day_number(last_day) - F.col("day_number")
    periods = {f"last_{days}": days for days in sorted(settings.period_days)}
    lookbacks = {"study": settings.study_days, **periods}
    cells, totals = materialize_with_metrics(
        daily_counts.filter(age_days.between(0, settings.study_days - 1))
        .groupBy(*_CELL_KEYS)
        .agg(
            *(
                _sum_if(age_days < days, "count").alias(name)
                for name, days in lookbacks.items()
            )
        ),
        **{name: F.sum(name) for name in lookbacks},
    )
    if not totals["study"]:
        return create_literal_df(incidents.sparkSession, [], _CLUSTER_SCHEMA)

    circles = _sum_over_circles(cells, [], ["study"], settings.radii)
    circles = materialize_for_join(circles.join(cells, _CELL_KEYS, "left_semi"))

    def scan(counts: DataFrame, keys: list[str]) -> DataFrame:
        recent_counts = _sum_over_circles(counts, keys, list(periods), settings.radii)
        scored = _score_cylinders(
            recent_counts.join(circles, _CELL_KEYS), periods, settings.radii, totals
        )
        return scored.select(
            *keys, *_CELL_KEYS, "radius", "days", "observed", "expected", "score"
        )

    replicas = scan(
        _simulate_replica_counts(cells, list(periods), settings), ["replica"]
    )
    replica_max_scores = [
        score for _, score in replicas.groupBy("replica").max("score").collect()
    ]
    ranked = _select_significant_cylinders(
        materialize(scan(cells, [])), replica_max_scores, settings
    )
    clusters = islice(_drop_overlapping_cylinders(ranked), settings.clusters)
    rows = [
        (
            rank,
            cluster.cell_x * settings.cell_feet + settings.cell_feet // 2,
            cluster.cell_y * settings.cell_feet + settings.cell_feet // 2,
            cluster.radius * settings.cell_feet + settings.cell_feet // 2,
            last_day - timedelta(cluster.days - 1),
            last_day,
            cluster.observed,
            cluster.expected,
            cluster.observed / cluster.expected,
            cluster.score,
            (1 + sum(score >= cluster.score for score in replica_max_scores))
            / (1 + settings.replicas),
        )
        for rank, cluster in enumerate(clusters, start=1)
    ]
    return create_literal_df(incidents.sparkSession, rows, _CLUSTER_SCHEMA)


def space_time_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the areas with the largest excess of reports in recent weeks, with their p-values."""
    return detect_emerging_clusters(read_incidents(spark, data_dir))


def sample_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample from ``counts``, for any population size.

    Each item is selected with equal probability, and any surplus or shortfall is corrected in the
    same way. No step favours any item, so all subsets of ``sample_size`` items are equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def _sum_over_circles(
    cells: DataFrame, keys: list[str], measures: list[str], radii: tuple[int, ...]
) -> DataFrame:
    """Sum each measure over the circles around every cell, as columns ``<measure>_r<radius>``."""
    squared_distance = squared_length(F.col("dx"), F.col("dy"))
    sums = [
        _sum_if(squared_distance <= radius**2, measure).alias(f"{measure}_r{radius}")
        for measure in measures
        for radius in radii
    ]
    centre = [
        (F.col(f"cell_{axis}") + F.col(f"d{axis}")).alias(f"cell_{axis}")
        for axis in "xy"
    ]
    return (
        cells.withColumn("dx", explode_neighbour_indexes(F.lit(0), max(radii)))
        .withColumn("dy", explode_neighbour_indexes(F.lit(0), max(radii)))
        .filter(squared_distance <= max(radii) ** 2)
        .groupBy(*keys, *centre)
        .agg(*sums)
    )


def _score_cylinders(
    circles: DataFrame,
    periods: dict[str, int],
    radii: tuple[int, ...],
    totals: dict[str, int],
) -> DataFrame:
    """Score each cylinder whose report count is at least two and higher than expected."""
    cylinders = [
        F.struct(
            F.lit(radius).alias("radius"),
            F.lit(days).alias("days"),
            F.col(f"{name}_r{radius}").alias("observed"),
            (F.col(f"study_r{radius}") * (totals[name] / totals["study"])).alias(
                "expected"
            ),
        )
        for name, days in periods.items()
        for radius in radii
    ]
    observed = F.col("observed")
    expected = F.col("expected")
    study_total = totals["study"]
    inside_term = observed * F.ln(observed / expected)
    outside_term = (study_total - observed) * F.log1p(
        (expected - observed) / (study_total - expected)
    )
    return (
        circles.select("*", F.inline(F.array(*cylinders)))
        .filter((observed >= 2) & (observed > expected))
        .withColumn("score", inside_term + outside_term)
    )


def _simulate_replica_counts(
    cells: DataFrame, periods: list[str], settings: ScanSettings
) -> DataFrame:
    """Simulate the recent report counts per cell for each replica.

    Permuting dates is equivalent to sampling each period's reports from the cells without
    replacement. This needs only the cell totals, so replica size is bounded by the number of cells
    rather than the number of reports.
    """
    seed = settings.seed
    cell_order = [(name, "ascending") for name in _CELL_KEYS]

    def simulate_replica(table: pa.Table) -> pa.Table:
        table = table.sort_by(cell_order)
        rng = np.random.default_rng([seed, table["replica"][0].as_py()])
        study_counts = table["study"].to_numpy()
        sampled = np.zeros_like(study_counts)
        for name in periods:
            sample_size = table[name].to_numpy().sum() - sampled.sum()
            sampled = sampled + sample_without_replacement(
                rng, study_counts - sampled, sample_size
            )
            table = table.set_column(
                table.column_names.index(name), name, pa.array(sampled)
            )
        return table.filter(sampled > 0)

    replicated = explode_steps(cells, "replica", range(settings.replicas))
    num_partitions = min(
        settings.replicas, cells.sparkSession.sparkContext.defaultParallelism
    )
    return (
        replicated.repartition(num_partitions, "replica")
        .groupBy("replica")
        .applyInArrow(simulate_replica, replicated.schema)
    )


def _select_significant_cylinders(
    cylinders: DataFrame, replica_max_scores: list[float], settings: ScanSettings
) -> list[Row]:
    """Return the significant cylinders by descending score, or the top one if there are none."""
    sort_order = [F.desc("score"), "radius", "days", *_CELL_KEYS]
    thresholds = [
        math.inf,
        *sorted(replica_max_scores, reverse=True),
        *[0.0] * (settings.replicas + 1),
    ]
    critical_value = thresholds[
        math.floor(settings.significance * (settings.replicas + 1) + 1e-9)
    ]
    significant = cylinders.filter(F.col("score") > critical_value)
    rows = collect_at_most(significant, _MAX_CYLINDERS, "significant cylinders")
    ranked = sorted(
        rows, key=lambda c: (-c.score, c.radius, c.days, c.cell_x, c.cell_y)
    )
    return ranked or cylinders.orderBy(sort_order).take(1)


def _drop_overlapping_cylinders(ranked: list[Row]) -> Iterator[Row]:
    """Yield cylinders in rank order, skipping any whose circle intersects one already yielded."""
    x, y, radius = (
        np.array([row[name] for row in ranked]) for name in (*_CELL_KEYS, "radius")
    )
    remaining = np.arange(len(ranked))
    while len(remaining):
        best = remaining[0]
        yield ranked[best]
        squared_distance = (x[remaining] - x[best]) ** 2 + (y[remaining] - y[best]) ** 2
        remaining = remaining[
            squared_distance > (radius[remaining] + radius[best]) ** 2
        ]
