"""Dashboard panels that compare offense categories."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.times import month_from_number
from blotter.operators.fields import select_typed_fields
from blotter.operators.series import fill_gaps
from blotter.sources.datasets import read_incidents

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def monthly_comparisons(incidents: DataFrame) -> DataFrame:
    """Compare each category's monthly count with the counts one and twelve months earlier."""
    month_window = Window.partitionBy("primary_type").orderBy("month_number")

    def lag_count(months: int) -> Column:
        return F.coalesce(
            F.sum("count").over(month_window.rangeBetween(-months, -months)), F.lit(0)
        )

    return (
        select_typed_fields(incidents, ["month_number"], ["primary_type"])
        .groupBy("primary_type", "month_number")
        .count()
        .select(
            "primary_type",
            month_from_number(F.col("month_number")).alias("month"),
            "count",
            lag_count(1).alias("previous_month"),
            lag_count(12).alias("previous_year"),
        )
        .withColumn(
            "yearly_change",
            F.try_divide(F.col("count") - F.col("previous_year"), "previous_year"),
        )
    )


def yearly_shares(incidents: DataFrame) -> DataFrame:
    """Compute each category's share of reports and its rank within each year."""
    year_window = Window.partitionBy("calendar_year")
    return (
        select_typed_fields(incidents, ["calendar_year"], ["primary_type"])
        .groupBy("calendar_year", "primary_type")
        .count()
        .withColumn("share", F.col("count") / F.sum("count").over(year_window))
        .withColumn(
            "category_rank", F.rank().over(year_window.orderBy(F.desc("count")))
        )
    )


def hours_by_weekday(incidents: DataFrame) -> DataFrame:
    """Count reports by category and hour, pivoted by weekday and gap-filled to all 24 hours."""
    weekday = F.weekday(F.col("occurred_at").cast("date"))
    counts = (
        select_typed_fields(incidents, ["occurred_at"], ["primary_type"])
        .groupBy("primary_type", F.hour("occurred_at").alias("hour_of_day"))
        .agg(
            *(
                F.count_if(weekday == index).alias(name)
                for index, name in enumerate(WEEKDAYS)
            ),
            F.count("*").alias("total"),
        )
    )
    return fill_gaps(counts, ["primary_type"], "hour_of_day", range(24))


def outcome_rates(incidents: DataFrame) -> DataFrame:
    """Compute arrest and domestic rates by year and category, ignoring null flags in each rate."""
    arrest = F.col("arrest").cast("int")
    domestic = F.col("domestic")
    return (
        select_typed_fields(
            incidents, ["calendar_year"], ["primary_type", "arrest", "domestic"]
        )
        .groupBy("calendar_year", "primary_type")
        .agg(
            F.count("*").alias("count"),
            F.avg(arrest).alias("arrest_rate"),
            F.avg(domestic.cast("int")).alias("domestic_rate"),
            F.avg(F.when(domestic, arrest)).alias("domestic_arrest_rate"),
        )
    )


def monthly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year comparisons for each category."""
    return monthly_comparisons(read_incidents(spark, data_dir))


def category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's yearly share and rank."""
    return yearly_shares(read_incidents(spark, data_dir))


def hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's counts by hour and weekday, for shift planning."""
    return hours_by_weekday(read_incidents(spark, data_dir))


def arrest_domestic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly arrest and domestic incident rates for each category."""
    return outcome_rates(read_incidents(spark, data_dir))
