"""Seasonal decomposition and change point detection for monthly counts by category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.times import month_from_number, month_numbers
from blotter.operators.series import count_series
from blotter.schema import EXPORT_YEARS
from blotter.sources.datasets import read_incidents


def decompose_monthly_counts(
    incidents: DataFrame, years: range = EXPORT_YEARS
) -> DataFrame:
    """Apply classical additive decomposition (trend, seasonal, remainder) to monthly counts."""
    category_window = Window.partitionBy("primary_type")
    ordered_window = category_window.orderBy("month_number")
    calendar_month_window = Window.partitionBy(
        "primary_type", F.col("month_number") % 12
    )
    inner_sum = F.sum("count").over(ordered_window.rowsBetween(-5, 5))
    endpoint_sum = F.lag("count", 6).over(ordered_window) + F.lead("count", 6).over(
        ordered_window
    )
    detrended = F.col("count") - F.col("trend")
    return (
        count_series(incidents, "primary_type", "month_number", month_numbers(years))
        .withColumn("trend", (2 * inner_sum + endpoint_sum) / 24)
        .withColumn("effect", F.avg(detrended).over(calendar_month_window))
        # The series covers whole years, so this average weights all 12 monthly effects equally.
        .withColumn("seasonal", F.col("effect") - F.avg("effect").over(category_window))
        .select(
            "primary_type",
            month_from_number(F.col("month_number")).alias("month"),
            "count",
            "trend",
            "seasonal",
            (detrended - F.col("seasonal")).alias("remainder"),
        )
    )


def detect_change_points(
    incidents: DataFrame, years: range = EXPORT_YEARS, min_segment_months: int = 12
) -> DataFrame:
    """Find each category's split into two constant-mean segments that minimizes squared error."""
    months = month_numbers(years)
    category_window = Window.partitionBy("primary_type")
    sum_before = F.col("before")
    total = F.col("total")
    months_before = F.col("month_number") - months.start + 1
    months_after = len(months) - months_before

    # The error reduction is a ratio too large to compare exactly as a double, so split it into
    # integer and fractional parts.
    scaled_mean_diff = (sum_before * len(months) - total * months_before).cast(
        "decimal(18, 0)"
    )
    numerator = scaled_mean_diff * scaled_mean_diff
    denominator = months_before * months_after
    remainder = numerator % denominator
    score = F.struct(
        ((numerator - remainder) / denominator).alias("whole"),
        (remainder.cast("double") / denominator).alias("fraction"),
        months_after.alias("earliness"),
    )
    change_point = F.struct(
        month_from_number(F.col("month_number") + 1).alias("shift_month"),
        (sum_before / months_before).alias("mean_before"),
        ((total - sum_before) / months_after).alias("mean_after"),
    )
    return (
        count_series(incidents, "primary_type", "month_number", months)
        .withColumn(
            "before", F.sum("count").over(category_window.orderBy("month_number"))
        )
        .withColumn("total", F.sum("count").over(category_window))
        .filter(F.least(months_before, months_after) >= min_segment_months)
        .groupBy("primary_type")
        .agg(F.max_by(change_point, score).alias("best"))
        .select("primary_type", "best.*")
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend, seasonal and remainder components of each category's monthly counts."""
    return decompose_monthly_counts(read_incidents(spark, data_dir))


def category_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month of the strongest level shift for each category."""
    return detect_change_points(read_incidents(spark, data_dir))
