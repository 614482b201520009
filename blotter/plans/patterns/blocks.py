"""Incident concentration and repeat intervals by street block."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.times import SECONDS_PER_DAY
from blotter.operators.fields import select_typed_fields
from blotter.operators.quantiles import order_statistics
from blotter.operators.sequences import with_previous_time
from blotter.sources.datasets import read_incidents
from blotter.storage import materialize


def compute_yearly_concentration(incidents: DataFrame) -> DataFrame:
    """Compute the yearly Gini coefficient and the fewest blocks covering 25% and 50% of incidents.

    Blocks are grouped by incident count (``size``). A year with n rows has fewer than sqrt(2n)
    distinct sizes, so sorting them is cheap regardless of the number of blocks.
    """
    size, num_blocks = F.col("size"), F.col("blocks")
    year_window = Window.partitionBy("calendar_year")
    size_desc_window = year_window.orderBy(F.desc("size"))
    size_histogram = (
        select_typed_fields(incidents, ["calendar_year", "block"])
        .groupBy("calendar_year", "block")
        .agg(F.count("*").alias("size"))
        .groupBy("calendar_year", "size")
        .agg(F.count("*").alias("blocks"))
        .withColumns(
            {
                "all_rows": F.sum(size * num_blocks).over(year_window),
                "all_blocks": F.sum(num_blocks).over(year_window),
                "rows_above": F.sum(size * num_blocks).over(size_desc_window)
                - size * num_blocks,
                "blocks_above": F.sum(num_blocks).over(size_desc_window) - num_blocks,
            }
        )
    )

    def count_blocks_for_share(denominator: int) -> Column:
        remaining_rows = F.ceil(F.col("all_rows") / denominator) - F.col("rows_above")
        required_blocks = F.col("blocks_above") + F.ceil(remaining_rows / size)
        return F.min(
            F.when(remaining_rows.between(1, size * num_blocks), required_blocks)
        )

    # To sum pairwise differences, add each block's size once per smaller block and subtract it
    # once per larger block.
    smaller_minus_larger = F.col("all_blocks") - num_blocks - 2 * F.col("blocks_above")
    pairwise_diff_sum = F.sum(
        (size * num_blocks).cast("decimal(18, 0)") * smaller_minus_larger
    )
    return size_histogram.groupBy("calendar_year").agg(
        F.max("all_rows").alias("count"),
        F.max("all_blocks").alias("blocks"),
        count_blocks_for_share(4).alias("blocks_for_quarter"),
        count_blocks_for_share(2).alias("blocks_for_half"),
        (
            pairwise_diff_sum.cast("double") / F.max("all_rows") / F.max("all_blocks")
        ).alias("gini"),
    )


def compute_repeat_intervals(incidents: DataFrame) -> DataFrame:
    """Summarize the intervals between consecutive incidents on the same block, per category.

    Rows with the same block, category and timestamp are deduplicated into one event.
    """
    keys = ["block", "category"]
    events = select_typed_fields(incidents, [*keys, "occurred_at"]).distinct()
    gap = F.col("gap")
    histogram = materialize(
        with_previous_time(events, keys, "occurred_at")
        .withColumn("gap", (F.col("occurred_at") - F.col("previous_time")).cast("long"))
        .groupBy("category", "gap")
        .count()
    )

    def count_events_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    totals = histogram.groupBy("category").agg(
        F.sum("count").alias("events"),
        count_events_where(gap.isNotNull()).alias("repeats"),
        count_events_where(gap <= 7 * SECONDS_PER_DAY).alias("within_7_days"),
        count_events_where(gap <= 30 * SECONDS_PER_DAY).alias("within_30_days"),
    )
    median_ranks = {
        "lower": lambda n: F.shiftright(n + 1, 1),
        "upper": lambda n: F.shiftright(n, 1) + 1,
    }
    medians = order_statistics(
        histogram.filter(gap.isNotNull()), "category", "gap", median_ranks
    ).select(
        "category", ((F.col("lower") + F.col("upper")) / 2).alias("median_gap_seconds")
    )
    return totals.join(medians, "category", "left").withColumnRenamed(
        "category", "primary_type"
    )


def block_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each year's incidents across street blocks."""
    return compute_yearly_concentration(read_incidents(spark, data_dir))


def repeat_block_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time between repeat incidents on the same street block, per category."""
    return compute_repeat_intervals(read_incidents(spark, data_dir))
