"""Counts precomputed for every combination of the dashboard's filters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.fields import select_typed_fields
from blotter.sources.datasets import read_incidents
from blotter.sources.warehouse import write_and_read_back

DIMENSIONS = ("calendar_year", "district", "primary_type")


def build_filter_cube(incidents: DataFrame) -> DataFrame:
    """Compute row, arrest and exact distinct case counts for every grouping set.

    ``rolled_up`` is the grouping id: one bit per rolled-up dimension, with the first dimension as
    the most significant bit.

    A plain distinct count would shuffle every case once per grouping set. Nearly all cases belong
    to a single cell, so their counts are additive. Only the few that span multiple cells need the
    expensive distinct count.
    """
    case_number = F.col("case_number")
    sums = [F.sum(name).alias(name) for name in ("count", "arrests")]
    case_sum = F.sum("cases").alias("cases")
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    cells = (
        select_typed_fields(incidents, optional=[*DIMENSIONS, "case_number", "arrest"])
        .groupBy("case_number", *DIMENSIONS)
        .agg(F.count("*").alias("count"), F.count_if("arrest").alias("arrests"))
        .withColumn(
            "spans_cells",
            F.count(case_number).over(Window.partitionBy(case_number)) > 1,
        )
    )
    additive = (
        cells.filter(~F.col("spans_cells"))
        .groupBy(*DIMENSIONS)
        .agg(*sums, F.count(case_number).alias("cases"))
        .cube(*DIMENSIONS)
        .agg(grouping_id, *sums, case_sum)
    )
    non_additive = (
        cells.filter("spans_cells")
        .cube(*DIMENSIONS)
        .agg(grouping_id, *sums, F.count_distinct(case_number).alias("cases"))
    )
    return (
        additive.unionByName(non_additive)
        .groupBy("rolled_up", *DIMENSIONS)
        .agg(*sums, case_sum)
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return counts for every combination of the year, district and category filters."""
    return write_and_read_back(
        build_filter_cube(read_incidents(spark, data_dir)), "cube"
    )
