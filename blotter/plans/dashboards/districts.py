"""Reports for district commanders."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.times import day_numbers
from blotter.operators.bounded import materialize_for_join
from blotter.operators.fields import prefilter_by_year, select_typed_fields
from blotter.operators.ranking import most_frequent, top_n_per_key
from blotter.operators.series import count_series
from blotter.schema import EXPORT_YEARS
from blotter.sources.datasets import read_incidents


def compute_moving_averages(
    incidents: DataFrame, years: range = EXPORT_YEARS
) -> DataFrame:
    """Return gap-filled daily counts per district with moving averages and year-to-date totals."""
    days = day_numbers(years)
    day_window = Window.partitionBy("district").orderBy("day_number")
    ytd_window = Window.partitionBy("district", F.year("new_date")).orderBy(
        "day_number"
    )

    def moving_average(window_days: int) -> Column:
        total = F.sum("count").over(day_window.rowsBetween(1 - window_days, 0))
        return F.when(
            F.col("day_number") >= days.start + window_days - 1, total / window_days
        )

    return (
        count_series(incidents, "district", "day_number", days)
        .withColumn("new_date", F.date_from_unix_date("day_number"))
        .select(
            "district",
            "new_date",
            "count",
            moving_average(7).alias("mean_7"),
            moving_average(28).alias("mean_28"),
            F.sum("count").over(ytd_window).alias("year_to_date"),
        )
    )


def get_top_blocks(incidents: DataFrame, limit: int = 10) -> DataFrame:
    """Return each district's busiest blocks with their most frequent category and location type.

    Blocks are ranked first, so categories and location types are counted only for the top blocks.
    """
    reports = select_typed_fields(
        incidents, ["district", "block"], ["primary_type", "location_description"]
    )
    top_blocks = top_n_per_key(
        reports.groupBy("district", "block").count(), "district", ["block"], limit
    )
    block_cols = ["district", "block_rank", "block", "count"]

    def get_mode(attribute: str) -> Column:
        return most_frequent(
            F.when(F.col("trait") == attribute, F.col("value")), "rows"
        )

    return (
        reports.join(materialize_for_join(top_blocks), ["district", "block"])
        .withColumnRenamed("rank", "block_rank")
        .unpivot(block_cols, ["primary_type", "location_description"], "trait", "value")
        .groupBy(*block_cols, "trait", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy(*block_cols)
        .agg(
            get_mode("primary_type").alias("top_type"),
            get_mode("location_description").alias("top_place"),
        )
    )


def get_comparison_periods(report_date: date) -> dict[str, tuple[date, date]]:
    """Return the inclusive start and end dates of each period in the command report."""

    def get_lookback_range(start_offset: int, end_offset: int) -> tuple[date, date]:
        return report_date - timedelta(start_offset), report_date - timedelta(
            end_offset
        )

    year = report_date.year
    month = report_date.month
    day = report_date.day
    prior_year_date = date(year - 1, month, 28 if (month, day) == (2, 29) else day)
    return {
        "last_7": get_lookback_range(6, 0),
        "prior_7": get_lookback_range(13, 7),
        "last_28": get_lookback_range(27, 0),
        "prior_28": get_lookback_range(55, 28),
        "year_to_date": (date(year, 1, 1), report_date),
        "prior_year_to_date": (date(year - 1, 1, 1), prior_year_date),
    }


def compare_periods(incidents: DataFrame, report_date: date) -> DataFrame:
    """Count reports by district and category in current and prior periods as of ``report_date``."""
    periods = get_comparison_periods(report_date)
    period_filters = {
        name: F.col("new_date").between(*bounds) for name, bounds in periods.items()
    }
    recent = prefilter_by_year(incidents, report_date.year - 1, report_date.year)
    return (
        select_typed_fields(recent, ["new_date"], ["district", "primary_type"])
        .filter(F.greatest(*period_filters.values()))
        .groupBy("district", "primary_type")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in period_filters.items()
            )
        )
    )


def daily_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily district counts with 7- and 28-day means and year-to-date totals."""
    return compute_moving_averages(read_incidents(spark, data_dir))


def top_blocks_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten street blocks in each district by report count."""
    return get_top_blocks(read_incidents(spark, data_dir))


def district_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 7-day, 28-day and year-to-date counts with prior periods as of 31 October 2022."""
    return compare_periods(read_incidents(spark, data_dir), date(2022, 10, 31))
