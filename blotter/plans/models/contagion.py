"""A self-exciting point process over grid cells and days, based on Mohler et al. (JASA, 2011).

A category's daily rate in a cell is a weighted sum of features. Three are background features: the
cell's long-run count, that of its eight neighbours, and a uniform floor, each scaled by citywide
monthly volume. The rest are trigger features: the category's recent incidents in the cell or its
neighbours, bucketed by lag in days. Every feature sums to the category's total over all cells and
days, so its fitted weight is the share of incidents attributed to it.
"""

from calendar import monthrange
from collections import Counter
from dataclasses import dataclass
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.geometry import explode_neighbour_indexes, grid_cell
from blotter.functions.times import day_from_number, day_number
from blotter.operators.bounded import (
    broadcast_if_small,
    collect_at_most,
    create_literal_df,
)
from blotter.operators.fields import select_typed_fields
from blotter.operators.series import collect_daily_totals
from blotter.sources.datasets import read_incidents
from blotter.storage import materialize, materialize_with_metrics

# Inclusive (min, max) lag ranges, in days since a triggering incident.
LAG_BANDS = ((1, 3), (4, 10), (11, 28))

BACKGROUND_FEATURES = ("usual_here", "usual_around", "floor")
TRIGGER_FEATURES = tuple(
    f"{zone}_{min_lag}_to_{max_lag}_days"
    for zone in ("here", "around")
    for min_lag, max_lag in LAG_BANDS
)
FEATURES = BACKGROUND_FEATURES + TRIGGER_FEATURES

_CATEGORY_CELL_KEYS = ["category", "cell_x", "cell_y"]
_CELLS_PER_ZONE = {"here": 1, "around": 8}
_MAX_CATEGORIES = 100_000

# Fitting stops once every category's expected log-likelihood gain is below this threshold.
_CONVERGENCE_TOLERANCE = 0.05


@dataclass(frozen=True)
class _IncidentAggregates:
    """Daily and total counts per category and cell, citywide daily totals, and uniform floors."""

    daily: DataFrame
    places: DataFrame
    city: dict[int, int]
    floors: DataFrame


@dataclass(frozen=True)
class ContagionModel:
    """Feature values for each cell and day with incidents, and the fitted weights per category.

    ``unsettled`` lists the categories that did not converge within the iteration limit; they are
    flagged in the results.
    """

    records: _IncidentAggregates
    exposures: DataFrame
    weights: dict[str, np.ndarray]
    unsettled: list[str]

    def source_shares(self) -> DataFrame:
        """Return the share of each category's incidents attributed to each feature."""
        rows = [
            (
                category,
                feature,
                feature in TRIGGER_FEATURES,
                float(share),
                category not in self.unsettled,
            )
            for category, shares in self.weights.items()
            for feature, share in zip(FEATURES, shares)
        ]
        base_schema = (
            "primary_type string, source string, is_trigger boolean, share double"
        )
        return create_literal_df(
            self.exposures.sparkSession, rows, f"{base_schema}, converged boolean"
        )

    def cell_risks(self) -> DataFrame:
        """Return background and triggered counts and next-day rates per category and cell.

        Rates are for the day after the data ends. Each category is scored in every cell with an
        incident of any category, and in the cells adjacent to its own incidents.
        """
        count = F.col("count")
        background = F.col("background")
        triggered = F.col("triggered")
        features_df = self.exposures.unionByName(
            _build_next_day_rows(self.records, list(self.weights))
        )

        def sum_attributed_counts(rate: Column) -> Column:
            return F.sum(
                F.when(count > 0, count * rate / (background + triggered)).otherwise(0)
            )

        return (
            _with_rates(features_df, self.weights)
            .groupBy(F.col("category").alias("primary_type"), "cell_x", "cell_y")
            .agg(
                F.sum(count).alias("count"),
                sum_attributed_counts(background).alias("background_count"),
                sum_attributed_counts(triggered).alias("triggered_count"),
                F.sum(F.when(count == 0, background)).alias("next_day_background_rate"),
                F.sum(F.when(count == 0, triggered)).alias("next_day_triggered_rate"),
            )
            .withColumn("converged", ~F.col("primary_type").isin(self.unsettled))
        )


def fit_contagion(
    incidents: DataFrame,
    side: int = 500,
    first_day: date = date.min,
    last_day: date = date.max,
    max_steps: int = 100,
) -> ContagionModel:
    """Fit all categories at once by maximum likelihood, using every incident in the date range.

    The log-likelihood is concave in the weights. Each Newton step runs one aggregation over the
    exposures and produces a small matrix per category.
    """
    aggregates = _aggregate_incidents(incidents, side, first_day, last_day)
    exposures = materialize(_compute_exposures(aggregates))
    category_rows = collect_at_most(
        aggregates.floors.select("category"), _MAX_CATEGORIES, "categories"
    )
    initial_weights = np.array(
        [1 if feature in TRIGGER_FEATURES else 20 for feature in FEATURES]
    )
    weights = {
        category: initial_weights / initial_weights.sum()
        for (category,) in category_rows
    }
    unconverged = dict(weights)
    for _ in range(max_steps):
        if not unconverged:
            break
        for category, neg_hessian in _compute_negative_hessians(
            exposures, unconverged
        ).items():
            weights[category], gain = _newton_step(weights[category], neg_hessian)
            unconverged[category] = weights[category]
            if gain < _CONVERGENCE_TOLERANCE:
                del unconverged[category]
    return ContagionModel(aggregates, exposures, weights, list(unconverged))


def self_exciting_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate background and triggered risk per category and 500-foot grid cell."""
    return fit_contagion(read_incidents(spark, data_dir)).cell_risks()


def contagion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each category triggered by earlier incidents, by proximity and lag."""
    return fit_contagion(read_incidents(spark, data_dir)).source_shares()


def _aggregate_incidents(
    incidents: DataFrame, side: int, first_day: date, last_day: date
) -> _IncidentAggregates:
    daily_counts = materialize(
        select_typed_fields(incidents, ["category", "day_number", "x", "y"])
        .filter(
            F.col("day_number").between(day_number(first_day), day_number(last_day))
        )
        .groupBy("category", *grid_cell(side), "day_number")
        .count()
    )
    cell_totals, metrics = materialize_with_metrics(
        daily_counts.groupBy(*_CATEGORY_CELL_KEYS).agg(F.sum("count").alias("count")),
        cells=F.count_distinct("cell_x", "cell_y"),
    )
    floors = cell_totals.groupBy("category").agg(
        (F.sum("count") / max(metrics["cells"], 1)).alias("floor")
    )
    return _IncidentAggregates(
        daily_counts,
        cell_totals,
        collect_daily_totals(daily_counts),
        materialize(floors),
    )


def _expand_to_neighbours(counts: DataFrame) -> DataFrame:
    """Emit each ``count`` as ``here`` in its own cell and as ``around`` in its eight neighbours."""
    is_own_cell = (F.col("dx") == 0) & (F.col("dy") == 0)
    shifted_coords = {
        f"cell_{axis}": F.col(f"cell_{axis}") + F.col(f"d{axis}") for axis in "xy"
    }
    zone_counts = {
        "here": F.when(is_own_cell, F.col("count")),
        "around": F.when(~is_own_cell, F.col("count")),
    }
    return (
        counts.withColumn("dx", explode_neighbour_indexes(F.lit(0), 1))
        .withColumn("dy", explode_neighbour_indexes(F.lit(0), 1))
        .withColumns(shifted_coords | zone_counts)
        .drop("dx", "dy", "count")
    )


def _compute_exposures(aggregates: _IncidentAggregates) -> DataFrame:
    """Compute the feature values for each category, cell and day with incidents.

    Counts are replicated to neighbouring cells and summed with a window over each cell's days. This
    avoids a self-join of incidents and limits each window partition to one row per day.
    """
    cell_window = Window.partitionBy(*_CATEGORY_CELL_KEYS).orderBy("day_number")

    def count_per_cell(zone: str, frame_start: int, frame_end: int) -> Column:
        total = F.sum(zone).over(cell_window.rangeBetween(frame_start, frame_end))
        return F.coalesce(total, F.lit(0)) / _CELLS_PER_ZONE[zone]

    trigger_cols = [
        count_per_cell(zone, -max_lag, -min_lag) / (max_lag - min_lag + 1)
        for zone in _CELLS_PER_ZONE
        for min_lag, max_lag in LAG_BANDS
    ]
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    shares = _compute_daily_shares(aggregates.city).items()
    day_shares_df = create_literal_df(
        aggregates.daily.sparkSession, shares, "day_number int, day_share double"
    )
    return (
        _expand_to_neighbours(aggregates.daily)
        .join(
            broadcast_if_small(aggregates.places.select(_CATEGORY_CELL_KEYS)),
            _CATEGORY_CELL_KEYS,
            "left_semi",
        )
        .repartition(*_CATEGORY_CELL_KEYS)
        .groupBy(*_CATEGORY_CELL_KEYS, "day_number")
        .agg(*(F.sum(zone).alias(zone) for zone in _CELLS_PER_ZONE))
        .select(
            *_CATEGORY_CELL_KEYS,
            F.col("here").alias("count"),
            "day_number",
            # Exclude the current day's incidents to avoid target leakage.
            (count_per_cell("here", *unbounded_frame) - F.col("here")).alias(
                "usual_here"
            ),
            count_per_cell("around", *unbounded_frame).alias("usual_around"),
            *(
                feature.alias(name)
                for name, feature in zip(TRIGGER_FEATURES, trigger_cols)
            ),
        )
        .filter(F.col("count").isNotNull())
        .join(broadcast_if_small(aggregates.floors), "category")
        .join(broadcast_if_small(day_shares_df), "day_number")
        .withColumns(
            {name: F.col(name) * F.col("day_share") for name in BACKGROUND_FEATURES}
        )
        .select(*_CATEGORY_CELL_KEYS, "count", *FEATURES)
    )


def _build_next_day_rows(
    aggregates: _IncidentAggregates, categories: list[str]
) -> DataFrame:
    """Build zero-count rows that sum to the next day's feature values per category and cell."""
    last_day = max(aggregates.city, default=0)
    day_share = _compute_daily_shares(aggregates.city).get(last_day, 0.0)
    lag = last_day + 1 - F.col("day_number")
    background = _expand_to_neighbours(aggregates.places).select(
        *_CATEGORY_CELL_KEYS,
        *(
            (F.col(zone) * day_share / num_cells).alias(f"usual_{zone}")
            for zone, num_cells in _CELLS_PER_ZONE.items()
        ),
    )
    trigger_cols = [
        F.when(
            lag.between(min_lag, max_lag),
            F.col(zone) / (num_cells * (max_lag - min_lag + 1)),
        )
        for zone, num_cells in _CELLS_PER_ZONE.items()
        for min_lag, max_lag in LAG_BANDS
    ]
    triggers = _expand_to_neighbours(
        aggregates.daily.filter(lag <= LAG_BANDS[-1][1])
    ).select(
        *_CATEGORY_CELL_KEYS,
        *(feature.alias(name) for name, feature in zip(TRIGGER_FEATURES, trigger_cols)),
    )
    floors = (
        aggregates.places.select("cell_x", "cell_y")
        .distinct()
        .withColumn("category", F.explode(F.lit(categories).cast("array<string>")))
        .join(broadcast_if_small(aggregates.floors), "category")
        .withColumns({"floor": F.col("floor") * day_share, "count": F.lit(0)})
    )
    features_df = background.unionByName(triggers, allowMissingColumns=True)
    return features_df.unionByName(floors, allowMissingColumns=True).fillna(0)


def _compute_daily_shares(daily_totals: dict[int, int]) -> dict[int, float]:
    """Compute each day's share of all incidents, averaged over the observed part of its month."""
    first_day = min(daily_totals, default=0)
    stop_day = max(daily_totals, default=0) + 1

    def get_month_range(epoch_day: int) -> range:
        day = day_from_number(epoch_day)
        month_start = epoch_day - day.day + 1
        return range(
            max(month_start, first_day),
            min(month_start + monthrange(day.year, day.month)[1], stop_day),
        )

    monthly_totals = Counter()
    for day, count in daily_totals.items():
        monthly_totals[get_month_range(day)] += count
    total = monthly_totals.total()
    return {
        day: monthly_totals[month := get_month_range(day)] / len(month) / total
        for day in daily_totals
    }


def _with_rates(exposures: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    def compute_rate(features: tuple[str, ...]) -> Column:
        return F.expr(
            " + ".join(f"{name} * weights[{FEATURES.index(name)}]" for name in features)
        )

    weights_df = create_literal_df(
        exposures.sparkSession,
        weights.items(),
        "category string, weights array<double>",
    )
    # Safe to broadcast: one small row per category, and at most _MAX_CATEGORIES rows.
    return exposures.join(F.broadcast(weights_df), "category").withColumns(
        {
            "background": compute_rate(BACKGROUND_FEATURES),
            "triggered": compute_rate(TRIGGER_FEATURES),
        }
    )


def _compute_negative_hessians(
    exposures: DataFrame, weights: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute the negative Hessian of each category's log-likelihood."""
    feature_pairs = combinations_with_replacement(FEATURES, 2)
    product_sums = F.expr(
        f"array({', '.join(f'sum(scale * {a} * {b})' for a, b in feature_pairs)})"
    )
    rate = F.col("background") + F.col("triggered")
    rates_df = _with_rates(exposures, weights).withColumn(
        "scale", F.col("count") / (rate * rate)
    )
    row_idx, col_idx = np.triu_indices(len(FEATURES))
    neg_hessians = {}
    for category, upper_triangle in (
        rates_df.groupBy("category").agg(product_sums).collect()
    ):
        matrix = neg_hessians[category] = np.zeros((len(FEATURES), len(FEATURES)))
        matrix[row_idx, col_idx] = matrix[col_idx, row_idx] = upper_triangle
    return neg_hessians


def _newton_step(
    weights: np.ndarray, neg_hessian: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return updated weights and the log-likelihood gain predicted by the quadratic approximation.

    A step can reduce a weight by at most 80%, which keeps every rate positive.
    """
    # In a mixture model, both the gradient and the incident count can be derived from the Hessian.
    gradient = neg_hessian @ weights - weights @ neg_hessian @ weights
    diagonal = np.maximum(neg_hessian.diagonal(), 1e-12)
    step = np.zeros_like(weights)
    for _ in range(50):
        for i in range(len(step)):
            unconstrained_step = (
                step[i] + (gradient[i] - neg_hessian[i] @ step) / diagonal[i]
            )
            step[i] = max(unconstrained_step, -0.8 * weights[i])
    gain = gradient @ step - step @ neg_hessian @ step / 2
    return (weights + step) / (weights + step).sum(), gain
