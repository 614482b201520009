"""Map layers: counts per web tile and a kernel density surface."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geometry import (
    cell_index,
    explode_neighbour_indexes,
    squared_length,
)
from blotter.operators.fields import point_counts
from blotter.operators.series import explode_steps
from blotter.sources.datasets import read_incidents

_SQUARE_FEET_PER_SQUARE_MILE = 5280**2


def count_by_tile(
    incidents: DataFrame, zoom_levels: range = range(10, 17)
) -> DataFrame:
    """Count reports per Web Mercator tile at the highest zoom level and roll up to lower levels."""
    max_zoom = zoom_levels[-1]
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    latitude_rad = F.radians(latitude)
    mercator_x = (longitude + 180) / 360
    mercator_y = (1 - F.ln(F.tan(latitude_rad) + 1 / F.cos(latitude_rad)) / math.pi) / 2
    tiles = (
        incidents.filter(
            latitude.between(-85, 85) & (longitude >= -180) & (longitude < 180)
        )
        .groupBy(
            F.floor(mercator_x * 2**max_zoom).cast("int").alias("tile_x"),
            F.floor(mercator_y * 2**max_zoom).cast("int").alias("tile_y"),
        )
        .count()
    )
    parent_keys = [
        F.call_function("shiftright", F.col(name), max_zoom - F.col("zoom")).alias(name)
        for name in ("tile_x", "tile_y")
    ]
    return (
        explode_steps(tiles, "zoom", zoom_levels)
        .groupBy("zoom", *parent_keys)
        .agg(F.sum("count").alias("count"))
    )


def estimate_kernel_density(
    points: DataFrame, cell_size: int = 500, bandwidth: int = 1000
) -> DataFrame:
    """Estimate reports per square mile at each cell centre using a quartic kernel."""
    radius_cells = math.ceil(bandwidth / cell_size)
    offsets = [
        F.col(axis) - (F.col(f"cell_{axis}") + 0.5) * cell_size for axis in ("x", "y")
    ]
    kernel_scale = 3 / (math.pi * bandwidth**2) * _SQUARE_FEET_PER_SQUARE_MILE
    closeness = F.col("closeness")
    return (
        points.withColumn(
            "cell_x",
            explode_neighbour_indexes(
                cell_index("x", cell_size).cast("int"), radius_cells
            ),
        )
        .withColumn(
            "cell_y",
            explode_neighbour_indexes(
                cell_index("y", cell_size).cast("int"), radius_cells
            ),
        )
        .withColumn("closeness", 1 - squared_length(*offsets) / bandwidth**2)
        .filter(closeness > 0)
        .groupBy("cell_x", "cell_y")
        .agg(
            F.sum("count").alias("rows_in_reach"),
            (F.sum(F.col("count") * closeness * closeness) * kernel_scale).alias(
                "density"
            ),
        )
    )


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per web map tile at zoom levels 10 to 16."""
    return count_by_tile(read_incidents(spark, data_dir))


def density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of reports per square mile on a 500-foot grid."""
    return estimate_kernel_density(point_counts(read_incidents(spark, data_dir)))
