"""Reporting delay statistics and nowcasts of late-arriving reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.times import month_from_number, month_number, wall_seconds
from blotter.operators.fields import select_typed_fields
from blotter.operators.quantiles import nearest_rank, order_statistics
from blotter.operators.series import fill_gaps
from blotter.operators.versions import distinct_inserts
from blotter.sources.datasets import read_updates
from blotter.storage import materialize


def delay_percentiles(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of the event-to-publication delay per category, in seconds."""
    inserts = distinct_inserts(messages, ["published_at", "date_text", "primary_type"])
    delay = wall_seconds(F.col("published_at")) - wall_seconds(F.col("occurred_at"))
    histogram = (
        select_typed_fields(inserts, ["occurred_at"], ["published_at", "primary_type"])
        .groupBy("primary_type", delay.alias("delay"))
        .count()
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99, "longest": 100}
    ranks = {name: nearest_rank(percentile) for name, percentile in percentiles.items()}
    statistics = order_statistics(
        materialize(histogram), "primary_type", "delay", ranks
    )
    return statistics.withColumnRenamed("n", "reports")


def chain_ladder(messages: DataFrame, year: int) -> DataFrame:
    """Return each month's count published by year end and its projected final count.

    Uses the chain-ladder method: the development factor for each lag is estimated from the months
    already observed at that lag. Each month's count is then multiplied by the factors of all its
    unobserved lags.
    """
    start_month = year * 12
    inserts = distinct_inserts(messages, ["published_at", "date_text"])
    reports = (
        select_typed_fields(inserts, ["month_number"], ["published_at"])
        .select(
            (F.col("month_number") - start_month).alias("month"),
            (month_number(F.col("published_at").cast("date")) - start_month).alias(
                "published"
            ),
        )
        .filter(F.col("month").between(0, 11) & (F.col("published") <= 11))
    )
    lag = F.greatest(F.col("published") - F.col("month"), F.lit(0))
    month_spine = messages.sparkSession.range(12, numPartitions=1).select(
        F.col("id").alias("month"), F.lit(0).alias("lag"), F.lit(0).alias("count")
    )
    counts = (
        reports.select("month", lag.alias("lag"), F.lit(1).alias("count"))
        .unionByName(month_spine)
        .groupBy("month", "lag")
        .agg(F.sum("count").alias("count"))
    )
    is_observed = F.col("month") + F.col("lag") <= 11
    lag_window = Window.partitionBy("lag")
    current_total = F.sum(F.when(is_observed, F.col("so_far"))).over(lag_window)
    previous_total = F.sum(F.when(is_observed, F.col("so_far") - F.col("count"))).over(
        lag_window
    )
    cumulative_factor = F.product(F.when(~is_observed, F.col("factor")))
    return (
        fill_gaps(counts, ["month"], "lag", range(12))
        .withColumn(
            "so_far", F.sum("count").over(Window.partitionBy("month").orderBy("lag"))
        )
        .withColumn("factor", F.try_divide(current_total, previous_total))
        .groupBy(month_from_number(F.col("month") + start_month).alias("month"))
        .agg(
            F.sum("count").alias("reported"),
            (F.sum("count") * F.coalesce(cumulative_factor, F.lit(1.0))).alias(
                "expected"
            ),
        )
    )


def reporting_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact publication delay percentiles for new reports in each category."""
    return delay_percentiles(read_updates(spark, data_dir))


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final monthly counts for 2023, adjusting for reporting delay."""
    return chain_ladder(read_updates(spark, data_dir), year=2023)
