"""Spike detection, long-term trends and category drift for districts and beats."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.times import day_number
from blotter.operators.fields import select_typed_fields
from blotter.schema import EXPORT_YEARS
from blotter.sources.datasets import read_incidents


def detect_spikes(
    incidents: DataFrame,
    data_start_date: date = date(EXPORT_YEARS.start, 1, 1),
    baseline_days: int = 28,
    threshold: int = 3,
) -> DataFrame:
    """Return the days on which a district's count has a rolling z-score above ``threshold``.

    The standard deviation is floored at 1 so low-volume districts do not alert on every incident.
    The comparison is scaled by ``baseline_days`` so that it uses exact integer arithmetic.
    """
    baseline_window = (
        Window.partitionBy("district")
        .orderBy("day_number")
        .rangeBetween(-baseline_days, -1)
    )
    count = F.col("count").cast("decimal(18, 0)")
    total = F.col("total")
    sum_of_squares = F.col("squares")
    scaled_excess = count * baseline_days - total
    scaled_variance = sum_of_squares * baseline_days - total * total
    is_spike = (scaled_excess > 0) & (
        scaled_excess * scaled_excess
        > F.greatest(scaled_variance, F.lit(baseline_days**2)) * threshold**2
    )
    stddev = F.sqrt(scaled_variance) / baseline_days
    return (
        select_typed_fields(incidents, ["district", "day_number"])
        .groupBy("district", "day_number")
        .count()
        .withColumn("total", F.coalesce(F.sum(count).over(baseline_window), F.lit(0)))
        .withColumn(
            "squares", F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0))
        )
        .filter(
            (F.col("day_number") >= day_number(data_start_date) + baseline_days)
            & is_spike
        )
        .select(
            "district",
            F.date_from_unix_date("day_number").alias("new_date"),
            "count",
            (total.cast("double") / baseline_days).alias("baseline"),
            stddev.alias("spread"),
            (
                scaled_excess.cast("double")
                / baseline_days
                / F.greatest(stddev, F.lit(1))
            ).alias("score"),
        )
    )


def compute_rank_trends(incidents: DataFrame, years: range = EXPORT_YEARS) -> DataFrame:
    """Compute Kendall's S and Sen's slope for each beat's yearly counts.

    Both statistics are robust to a single outlier year.
    """

    def get_year_count(year: Column) -> Column:
        return F.coalesce(F.try_element_at("by_year", year), F.lit(0))

    def compute_slopes(start_year: Column) -> Column:
        return F.transform(
            F.sequence(start_year + 1, F.lit(years[-1])),
            lambda end_year: (get_year_count(end_year) - get_year_count(start_year))
            / (end_year - start_year),
        )

    slopes = F.sort_array(
        F.flatten(F.transform(F.lit(list(years[:-1])), compute_slopes))
    )
    num_pairs = len(years) * (len(years) - 1) // 2
    kendall_s = F.aggregate(
        "slopes", F.lit(0.0), lambda acc, slope: acc + F.signum(slope)
    )
    sen_slope = (
        F.get("slopes", (num_pairs - 1) // 2) + F.get("slopes", num_pairs // 2)
    ) / 2
    return (
        select_typed_fields(incidents, ["beat", "calendar_year"])
        .filter(F.col("calendar_year").between(years[0], years[-1]))
        .groupBy("beat", "calendar_year")
        .count()
        .groupBy("beat")
        .agg(
            F.sum("count").alias("count"),
            F.map_from_entries(
                F.collect_list(F.struct("calendar_year", "count"))
            ).alias("by_year"),
        )
        .withColumn("slopes", slopes)
        .select(
            "beat",
            "count",
            kendall_s.cast("int").alias("kendall_s"),
            sen_slope.alias("sen_slope"),
        )
    )


def compute_category_drift(incidents: DataFrame) -> DataFrame:
    """Compute the year-over-year total variation distance of each district's category shares."""
    year = F.col("calendar_year")
    count = F.col("count")
    zero = F.lit(0).cast("long")
    # Emit each count twice: for its own year and as the following year's previous count.
    stacked_counts = F.stack(F.lit(2), year, count, zero, year + 1, zero, count)
    district_year_window = Window.partitionBy("district", "calendar_year")

    def compute_share(column: str) -> Column:
        return F.try_divide(column, F.sum(column).over(district_year_window))

    return (
        select_typed_fields(incidents, ["district", "calendar_year"], ["primary_type"])
        .groupBy("district", "calendar_year", "primary_type")
        .count()
        .select(
            "district",
            "primary_type",
            stacked_counts.alias("calendar_year", "now", "before"),
        )
        .groupBy("district", "calendar_year", "primary_type")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumn("moved", F.abs(compute_share("now") - compute_share("before")))
        .groupBy("district", "calendar_year")
        .agg(
            F.sum("now").alias("count"),
            F.sum("before").alias("previous_count"),
            (F.sum("moved") / 2).alias("drift"),
        )
        .filter(F.col("drift").isNotNull())
    )


def daily_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a district's count spiked above its trailing four-week baseline."""
    return detect_spikes(read_incidents(spark, data_dir))


def beat_trend_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the direction and slope of the long-term trend in each beat's yearly counts."""
    return compute_rank_trends(read_incidents(spark, data_dir))


def category_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in each district's category distribution."""
    return compute_category_drift(read_incidents(spark, data_dir))
