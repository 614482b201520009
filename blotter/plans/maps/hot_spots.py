"""Grid-based hot spot detection and year-over-year backtesting."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geometry import explode_neighbour_indexes, grid_cell
from blotter.operators.fields import select_typed_fields
from blotter.operators.ranking import top_n_per_key
from blotter.sources.datasets import read_dataset, read_incidents
from blotter.storage import materialize, materialize_with_metrics

_CELL_KEYS = ["cell_x", "cell_y"]


def compute_getis_ord_scores(
    incidents: DataFrame, beats: DataFrame, cell_size: int = 1000
) -> DataFrame:
    """Compute Gi* z-scores over 3 x 3 neighbourhoods for every cell in the beats' bounding box."""
    x_range, y_range = _get_grid_ranges(beats, cell_size)
    n = len(x_range) * len(y_range)
    in_bounds = F.col("cell_x").between(x_range.start, x_range.stop - 1)
    in_bounds &= F.col("cell_y").between(y_range.start, y_range.stop - 1)
    count = F.col("count")
    decimal_count = count.cast("decimal(18, 0)")
    counts, metrics = materialize_with_metrics(
        select_typed_fields(incidents, ["x", "y"])
        .groupBy(*grid_cell(cell_size))
        .count()
        .filter(in_bounds),
        rows=F.sum(count),
        squares=F.sum(decimal_count * decimal_count),
    )
    total = metrics["rows"] or 0
    sum_squares = int(metrics["squares"] or 0)
    grid = incidents.sparkSession.range(n).select(
        (F.col("id") % len(x_range) + x_range.start).cast("int").alias("cell_x"),
        (F.floor(F.col("id") / len(x_range)) + y_range.start)
        .cast("int")
        .alias("cell_y"),
    )

    # Scale the numerator and denominator by n so the mean and variance terms stay integers.
    w = F.col("neighbours")
    denominator = math.sqrt(n * sum_squares - total * total) * F.sqrt(
        w * (n - w) / max(n - 1, 1)
    )
    z_score = F.try_divide(F.col("nearby") * float(n) - w * float(total), denominator)
    is_same_cell = (F.col("to_x") == F.col("cell_x")) & (
        F.col("to_y") == F.col("cell_y")
    )
    return (
        grid.join(counts, _CELL_KEYS, "left")
        .fillna(0, ["count"])
        .withColumn("to_x", explode_neighbour_indexes(F.col("cell_x"), 1))
        .withColumn("to_y", explode_neighbour_indexes(F.col("cell_y"), 1))
        .groupBy("to_x", "to_y")
        .agg(
            F.sum(F.when(is_same_cell, count)).alias("count"),
            F.sum(count).alias("nearby"),
            F.count("*").alias("neighbours"),
        )
        .withColumnsRenamed({"to_x": "cell_x", "to_y": "cell_y"})
        .filter(in_bounds)
        .select(*_CELL_KEYS, "count", "nearby", z_score.alias("z_score"))
    )


def count_hot_spot_hits(
    incidents: DataFrame, cell_size: int = 1000, top_n: int = 100
) -> DataFrame:
    """Count each year's reports that fall in the previous year's ``top_n`` cells by volume."""
    year = F.col("calendar_year")
    counts = materialize(
        select_typed_fields(incidents, ["calendar_year", "x", "y"])
        .groupBy(year, *grid_cell(cell_size))
        .count()
    )
    this_and_next_year = F.stack(F.lit(2), year, F.lit(False), year + 1, F.lit(True))
    hot_spots = (
        top_n_per_key(counts, "calendar_year", _CELL_KEYS, top_n)
        .select(*_CELL_KEYS, this_and_next_year.alias("calendar_year", "was_hot"))
        .groupBy("calendar_year", *_CELL_KEYS)
        .agg(F.max("was_hot").alias("was_hot"), (F.count("*") == 2).alias("kept"))
    )
    return (
        counts.join(hot_spots, ["calendar_year", *_CELL_KEYS], "full")
        .groupBy("calendar_year")
        .agg(
            F.sum("count").alias("count"),
            F.coalesce(F.sum(F.when(F.col("was_hot"), F.col("count"))), F.lit(0)).alias(
                "hits"
            ),
            F.count_if("kept").cast("int").alias("cells_kept"),
            F.max("was_hot").alias("follows_a_year"),
        )
        .filter(F.col("follows_a_year") & (F.col("count") > 0))
        .select(
            year,
            "count",
            "hits",
            F.expr("hits / count").alias("hit_rate"),
            "cells_kept",
        )
    )


def grid_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each 1,000-foot grid cell with Getis-Ord Gi* to identify hot and cold spots."""
    return compute_getis_ord_scores(
        read_incidents(spark, data_dir), read_dataset(spark, data_dir, "beats")
    )


def hot_spot_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the previous year's top 100 cells as patrol targets for each year."""
    return count_hot_spot_hits(read_incidents(spark, data_dir))


def _get_grid_ranges(beats: DataFrame, cell_size: int) -> tuple[range, range]:
    vertex_cells = beats.select(F.inline("boundary")).select(*grid_cell(cell_size))
    min_x, max_x, min_y, max_y = vertex_cells.agg(
        *(agg_func(axis) for axis in _CELL_KEYS for agg_func in (F.min, F.max))
    ).first()
    if min_x is None:
        return range(0), range(0)
    return range(min_x, max_x + 1), range(min_y, max_y + 1)
