"""Approximate aggregates using mergeable sketches, so shuffle size does not grow with row count."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.times import month_number
from blotter.operators.fields import select_typed_fields
from blotter.operators.ranking import heavy_hitters
from blotter.sources.datasets import read_incidents
from blotter.sources.warehouse import write_and_read_back

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def estimate_cases(incidents: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cases per filing year and category."""
    return incidents.groupBy("incident_year", "primary_type").agg(
        F.count("*").alias("count"),
        F.hll_sketch_estimate(_hll_sketch("case_number")).alias("cases"),
    )


def build_monthly_block_sketches(incidents: DataFrame) -> DataFrame:
    """Build an HLL sketch of blocks per district and month. New months can simply be appended."""
    return (
        select_typed_fields(incidents, ["district", "month", "block"])
        .groupBy("district", "month")
        .agg(_hll_sketch("block").alias("blocks"))
    )


def estimate_trailing_active_blocks(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct blocks over a trailing window of ``months`` by merging monthly sketches."""
    trailing_window = (
        Window.partitionBy("district")
        .orderBy(month_number(F.col("month")))
        .rangeBetween(1 - months, 0)
    )
    active_blocks = F.hll_sketch_estimate(
        F.hll_union_agg("blocks").over(trailing_window)
    )
    return sketches.select("district", "month", active_blocks.alias("active_blocks"))


def estimate_edit_lag_quantiles(
    incidents: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate yearly percentiles of the lag in seconds from an incident to its last update."""
    lag = (F.col("updated_at") - F.col("occurred_at")).cast("long")
    quantiles = F.percentile_approx(
        lag, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    lag_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        select_typed_fields(incidents, ["occurred_at", "updated_at"])
        .groupBy(F.year("occurred_at").alias("calendar_year"))
        .agg(F.count("*").alias("count"), quantiles.alias("quantiles"))
        .select("*", F.explode(lag_by_percentile).alias("percentile", "lag_seconds"))
        .select("calendar_year", "percentile", "count", "lag_seconds")
    )


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and approximate distinct case counts per year and category."""
    return estimate_cases(read_incidents(spark, data_dir))


def approx_rolling_active_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of blocks with a report per district over a rolling 12-month window."""
    sketches = build_monthly_block_sketches(read_incidents(spark, data_dir))
    return estimate_trailing_active_blocks(
        write_and_read_back(sketches, "block_sketches")
    )


def approx_update_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate update lag quantiles, which determine the lookback window a refresh needs."""
    return estimate_edit_lag_quantiles(read_incidents(spark, data_dir))


def frequent_block_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (block, category) pairs that account for more than 0.1% of reports."""
    pairs = heavy_hitters(
        select_typed_fields(read_incidents(spark, data_dir), ["block", "category"])
    )
    return pairs.toDF("block", "primary_type", "estimated_count")


def _hll_sketch(column: str) -> Column:
    # Hash the values first because HLL sketches ignore empty strings.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)
