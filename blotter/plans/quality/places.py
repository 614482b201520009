"""Location data quality: missing or outlier coordinates, missing areas and outdated beats."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.geometry import squared_length
from blotter.functions.text import folded
from blotter.operators.bounded import materialize_for_join
from blotter.operators.fields import (
    with_pushdown_barrier,
    prefilter_by_year,
    field,
    select_typed_fields,
)
from blotter.operators.polygons import with_enclosing_polygon
from blotter.operators.ranking import most_frequent
from blotter.sources.datasets import read_dataset, read_incidents


def impute_points_from_blocks(incidents: DataFrame) -> DataFrame:
    """Impute missing coordinates with the most frequent point of the incident's block."""
    modal_points = _get_modal_points(incidents).withColumnRenamed("block", "lookup")
    points = with_pushdown_barrier(
        incidents.select("id", "block", field("x"), field("y")), ["x", "y"]
    )
    point_source = (
        F.when(F.col("x").isNotNull(), "recorded")
        .when(F.col("usual").isNotNull(), "block")
        .otherwise("none")
    )
    return (
        points.withColumn("lookup", folded(F.col("block")))
        .join(materialize_for_join(modal_points), "lookup", "left")
        .select(
            "id",
            "block",
            F.coalesce("x", "usual.x").alias("x"),
            F.coalesce("y", "usual.y").alias("y"),
            point_source.alias("point_source"),
        )
    )


def find_location_outliers(
    incidents: DataFrame, threshold_feet: int = 1320, min_rows: int = 3
) -> DataFrame:
    """Return incidents more than ``threshold_feet`` from their block's most frequent point.

    Blocks whose most frequent point occurs in fewer than ``min_rows`` rows are skipped.
    """
    distance = F.sqrt(
        squared_length(F.col("x") - F.col("usual.x"), F.col("y") - F.col("usual.y"))
    )
    return (
        select_typed_fields(incidents, ["block", "x", "y"], ["id"])
        .join(materialize_for_join(_get_modal_points(incidents, min_rows)), "block")
        .filter(distance > threshold_feet)
        .select("id", "block", "x", "y", "usual.*", distance)
        .toDF("id", "block", "x", "y", "block_x", "block_y", "feet_off")
    )


def impute_community_areas(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Keep community area codes found in ``areas`` and impute the rest with a spatial join."""
    areas = areas.select(field("community_area").alias("listed"), "boundary")
    valid_codes = materialize_for_join(areas.select("listed").distinct())
    is_unmatched = F.col("listed").isNull()
    joined_df = (
        incidents.withColumn("community_area", field("community_area"))
        .join(valid_codes, F.col("community_area") == F.col("listed"), "left")
        .withColumns({axis: F.when(is_unmatched, field(axis)) for axis in ("x", "y")})
        .select("id", "case_number", "listed", "x", "y")
    )
    area_source = (
        F.when(~is_unmatched, "recorded")
        .when(F.col("enclosing").isNotNull(), "located")
        .otherwise("none")
    )
    return with_enclosing_polygon(joined_df, areas, "listed").select(
        "id",
        "case_number",
        F.coalesce("listed", "enclosing").alias("community_area"),
        area_source.alias("area_source"),
    )


def count_by_beat_boundary(incidents: DataFrame, beats: DataFrame) -> DataFrame:
    """Count total and reassigned incidents per enclosing beat polygon and year."""
    points = select_typed_fields(incidents, ["calendar_year"], ["beat", "x", "y"])
    point_counts = points.groupBy(*points.columns).count()
    joined_df = with_enclosing_polygon(
        point_counts, beats.select(field("beat"), "boundary"), "beat"
    )
    reassigned = F.when(F.col("beat").eqNullSafe(F.col("enclosing")), 0).otherwise(
        F.col("count")
    )
    return (
        joined_df.groupBy("enclosing", "calendar_year")
        .agg(F.sum("count").alias("count"), F.sum(reassigned).alias("moved"))
        .withColumnRenamed("enclosing", "beat")
    )


def build_beat_crosswalk(
    incidents: DataFrame, beats: DataFrame, redrawn_in: int
) -> DataFrame:
    """Map old beats to current beats, weighted by geocoded incidents before ``redrawn_in``."""
    historical_df = prefilter_by_year(incidents, last_year=redrawn_in - 1)
    points = select_typed_fields(historical_df, ["new_date", "beat", "x", "y"])
    return (
        with_enclosing_polygon(points, beats.select(field("beat"), "boundary"), "beat")
        .groupBy(
            F.col("beat").alias("old_beat"), F.col("enclosing").alias("current_beat")
        )
        .agg(F.count("enclosing").alias("count"))
        .filter(F.col("count") > 0)
        .withColumn(
            "share",
            F.col("count") / F.sum("count").over(Window.partitionBy("old_beat")),
        )
    )


def coordinate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all incidents, backfilling coordinates from each block's most frequent point."""
    return impute_points_from_blocks(read_incidents(spark, data_dir))


def community_area_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all incidents, backfilling missing or invalid community areas from coordinates."""
    return impute_community_areas(
        read_incidents(spark, data_dir),
        read_dataset(spark, data_dir, "community_areas"),
    )


def recount_on_current_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents using current beat boundaries so counts are comparable across years."""
    return count_by_beat_boundary(
        read_incidents(spark, data_dir), read_dataset(spark, data_dir, "beats")
    )


def misplaced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents more than a quarter mile from their block, for re-geocoding."""
    return find_location_outliers(read_incidents(spark, data_dir))


def beat_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weights for reallocating metrics from pre-2011 beats to current beats."""
    beats = read_dataset(spark, data_dir, "beats")
    return build_beat_crosswalk(read_incidents(spark, data_dir), beats, redrawn_in=2011)


def _get_modal_points(incidents: DataFrame, min_rows: int = 1) -> DataFrame:
    return (
        select_typed_fields(incidents, ["block", "x", "y"])
        .groupBy("block", "x", "y")
        .count()
        .filter(F.col("count") >= min_rows)
        .groupBy("block")
        .agg(most_frequent(F.struct("x", "y")).alias("usual"))
    )
