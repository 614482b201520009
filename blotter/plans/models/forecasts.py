"""Incident count forecasts, each modeled as a local level times citywide seasonality."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.geometry import grid_cell
from blotter.functions.times import day_numbers, month_from_number
from blotter.operators.bounded import CALENDAR_MONTHS, collect_at_most
from blotter.operators.fields import select_typed_fields
from blotter.operators.series import fill_gaps, explode_steps, collect_daily_totals
from blotter.sources.datasets import read_incidents
from blotter.storage import materialize

_FORECAST_YEAR = 2022
_DAYS_PER_YEAR = 365.25
_HALF_LIFE_REPORT_COUNT = 4
_REPORTS_PER_HALF_LIFE = 50_000
_CELL_KEYS = ["cell_x", "cell_y"]

# Lower bound on the base-2 exponent of the decay weights, so their sums do not underflow.
_MIN_DECAY_EXPONENT = -100.0


def forecast_days(incidents: DataFrame, year: int) -> DataFrame:
    """Forecast each district's daily counts for ``year`` from earlier years, alongside actuals.

    A district's level is a linear trend fitted to its counts, adjusted for calendar effects and
    weighted toward recent days. The trend is a linear function of two weighted sums per district.
    """
    days = day_numbers(range(year, year + 1))
    counts = materialize(
        select_typed_fields(incidents, ["district", "day_number"])
        .groupBy("district", "day_number")
        .count()
    )
    history_df = counts.where(F.col("day_number") < days.start)
    daily_totals = collect_daily_totals(history_df)
    half_life_years = _half_life_years(
        sum(daily_totals.get(day - len(days), 0) for day in days)
    )
    years_ahead = (F.col("day_number") - days.start) / _DAYS_PER_YEAR
    weighted_count = F.col("count") * F.pow(F.lit(2.0), years_ahead / half_life_years)
    district_sums = history_df.groupBy("district").agg(
        F.sum(weighted_count).alias("mass"),
        F.sum(weighted_count * years_ahead).alias("moment"),
    )
    mass_coef, moment_coef = (
        F.get(F.lit(coefficients), F.col("day_number") - days.start)
        for coefficients in _compute_trend_weights(daily_totals, days, half_life_years)
    )
    forecast = F.col("mass") * mass_coef + F.col("moment") * moment_coef
    return (
        explode_steps(district_sums, "day_number", days)
        .join(counts, ["district", "day_number"], "left")
        .select(
            "district",
            F.date_from_unix_date("day_number").alias("new_date"),
            F.coalesce("count", F.lit(0)).alias("actual"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast"),
        )
    )


def forecast_cells(incidents: DataFrame, year: int, side: int = 1000) -> DataFrame:
    """Forecast each month of ``year`` one month ahead, for cells with incidents before that year.

    The citywide monthly forecast is allocated to cells in two ways: by their long-run shares and by
    the previous month's. The two are blended with the weight that best fits the previous year.
    """
    allocations = materialize(_allocate_monthly_forecasts(incidents, year, side))
    step = F.col("step")
    baseline = F.col("usual")
    deviation = F.col("latest") - F.col("usual")
    blend_weight_expr = F.try_divide(
        F.sum((F.col("actual") - baseline) * deviation), F.sum(deviation * deviation)
    )
    ((blend_weight,),) = allocations.where(step < 0).agg(blend_weight_expr).collect()
    return allocations.where((step >= 0) & F.col("known")).select(
        *_CELL_KEYS,
        month_from_number(step + year * 12).alias("month"),
        "actual",
        (baseline + min(max(blend_weight or 0.0, 0.0), 1.0) * deviation).alias(
            "forecast"
        ),
    )


def daily_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily counts per district for 2022 from data through 2021, alongside actuals."""
    return forecast_days(read_incidents(spark, data_dir), _FORECAST_YEAR)


def cell_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly counts per grid cell for 2022, one month ahead, alongside actuals."""
    return forecast_cells(read_incidents(spark, data_dir), _FORECAST_YEAR)


def _half_life_years(prior_year_count: int) -> float:
    """Choose the decay half-life. Estimating a level takes months of dense data, years if sparse."""
    return min(max(_REPORTS_PER_HALF_LIFE / max(prior_year_count, 1), 0.6), 2.0)


def _build_calendar_features(days: np.ndarray) -> np.ndarray:
    """Build annual Fourier terms and weekday, first-of-month and first-of-year indicators.

    Incidents with unknown dates are recorded on the first day of a month or year.
    """
    dates = pd.DatetimeIndex(days.astype("datetime64[D]"))
    angles = (
        2
        * np.pi
        * np.outer(days / _DAYS_PER_YEAR, np.arange(1, _HALF_LIFE_REPORT_COUNT + 1))
    )
    weekdays = np.eye(7)[dates.weekday]
    return np.column_stack(
        [np.sin(angles), np.cos(angles), weekdays, dates.day == 1, dates.dayofyear == 1]
    )


def _fit_calendar_effects(days: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit citywide calendar effects by Poisson regression, relative to a 365-day moving average."""
    level = pd.Series(counts).rolling(365, center=True, min_periods=1).mean().to_numpy()
    features = _build_calendar_features(days)
    effects = np.zeros(features.shape[1])
    prior_precision = 25 * np.eye(len(effects))
    for _ in range(12):
        mean = level * np.exp(features @ effects)
        # Clip outliers so one-off events such as riots or storms do not distort the seasonality.
        clipped_counts = np.minimum(counts, 1.5 * mean + 5 * np.sqrt(mean) + 1)
        gradient = features.T @ (clipped_counts - mean) - prior_precision @ effects
        effects += np.linalg.solve(
            features.T @ (features * mean[:, None]) + prior_precision, gradient
        )
    return effects


def _compute_trend_weights(
    daily_totals: dict[int, int], horizon: range, half_life_years: float
) -> np.ndarray:
    """Compute the coefficients of a district's ``mass`` and ``moment`` for each forecast day."""
    first_day = min(daily_totals, default=horizon.start - 1)
    last_day = max(daily_totals, default=horizon.start - 1)
    past_days = np.arange(first_day, last_day + 1)
    future_days = np.array(horizon)
    effects = _fit_calendar_effects(
        past_days,
        np.array([daily_totals.get(day, 0) for day in past_days], dtype=float),
    )

    def build_trend_features(days: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(days)), (days - horizon.start) / _DAYS_PER_YEAR]
        )

    train_days = np.arange(first_day, horizon.start)
    features = build_trend_features(train_days)
    exposure = np.exp(_build_calendar_features(train_days) @ effects) * 2 ** (
        features[:, 1] / half_life_years
    )
    # The ridge penalty keeps the trend flat when the history is too short to estimate a slope.
    normal_matrix = features.T @ (features * exposure[:, None]) + np.diag([0.0, 50.0])
    return np.linalg.solve(normal_matrix, build_trend_features(future_days).T) * np.exp(
        _build_calendar_features(future_days) @ effects
    )


def _allocate_monthly_forecasts(
    incidents: DataFrame, year: int, side: int
) -> DataFrame:
    """Compute each cell's ``usual`` and ``latest`` forecasts for month offsets -12 to 11."""
    step, steps = F.col("step"), range(-12, 12)
    counts = materialize(
        select_typed_fields(incidents, ["month_number", "x", "y"])
        .groupBy(*grid_cell(side), (F.col("month_number") - year * 12).alias("step"))
        .count()
        .where(step < steps.stop)
    )
    monthly_totals = dict(
        collect_at_most(counts.groupBy(step).sum("count"), CALENDAR_MONTHS, "months")
    )
    half_life = 12 * _half_life_years(
        sum(monthly_totals.get(month, 0) for month in range(-12, 0))
    )

    def allocate_forecast(
        cell_value: Column, city_total_fn: Callable[[int], float]
    ) -> Column:
        scale_factors = [
            _forecast_city_total(monthly_totals, target) / (city_total_fn(target) or 1)
            for target in steps
        ]
        return cell_value * F.get(F.lit(scale_factors), step - steps.start)

    def compute_decayed_total(target: int) -> float:
        return sum(
            count * 2 ** max(month / half_life, _MIN_DECAY_EXPONENT)
            for month, count in monthly_totals.items()
            if month < target
        )

    def get_previous_month_total(target: int) -> float:
        return monthly_totals.get(target - 1, 0)

    # Older months contribute only their total weight, so aggregate them into a single step.
    retained_steps = range(steps.start - 2, steps.stop)
    weight = F.col("count") * F.pow(
        F.lit(2.0), F.greatest(step / half_life, F.lit(_MIN_DECAY_EXPONENT))
    )
    aggregated_df = counts.groupBy(
        *_CELL_KEYS, F.greatest(step, F.lit(retained_steps.start)).alias("step")
    ).agg(F.sum("count").alias("actual"), F.sum(weight).alias("weight"))
    cell_window = Window.partitionBy(*_CELL_KEYS).orderBy(step)
    history_window = cell_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        fill_gaps(aggregated_df, _CELL_KEYS, "step", retained_steps)
        .withColumns(
            {
                "known": F.sum(F.when(step < 0, F.col("actual"))).over(history_window)
                > 0,
                "usual": allocate_forecast(
                    F.sum("weight").over(history_window), compute_decayed_total
                ),
                "latest": allocate_forecast(
                    F.lag("actual").over(cell_window), get_previous_month_total
                ),
            }
        )
        .where(step >= steps.start)
    )


def _forecast_city_total(monthly_totals: dict[int, int], target: int) -> float:
    """Forecast a month's citywide count as the trailing 12-month total times its seasonal share."""
    history = {
        month: count for month, count in monthly_totals.items() if month < target
    }
    num_months = target - min(history, default=target - 1)
    if num_months < 12:
        return sum(history.values()) / num_months
    # Count back in whole years so that each year starts with the target's calendar month.
    months = range(target - num_months // 12 * 12, target)
    counts_by_year = np.array(
        [history.get(month, 0) for month in months], dtype=float
    ).reshape(-1, 12)
    return float(
        counts_by_year[-1].sum()
        * (counts_by_year[:, 0].sum() + 1)
        / (counts_by_year.sum() + 12)
    )
