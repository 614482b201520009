"""Detect hot spots of arbitrary shape with exact DBSCAN on weighted points.

Every step operates on bounding boxes of points. Row counts of neighbouring boxes classify most
points as core or non-core without computing pairwise distances. All core points in a small enough
box belong to the same cluster, so connected components runs on boxes rather than points. For border
points, only the boxes that could contain the nearest core point are searched.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.geometry import grid_cell, squared_length
from blotter.operators.bounded import broadcast_if_small, materialize_for_join
from blotter.operators.boxes import (
    BoxTree,
    bounding_box,
    clique_cell_size,
    point_extent,
    find_box_edges,
    join_neighbouring_boxes,
    min_squared_distance,
    max_squared_distance,
    expand_children,
)
from blotter.operators.components import connected_components
from blotter.operators.fields import point_counts
from blotter.sources.datasets import read_incidents
from blotter.storage import materialize, materialize_with_metrics

_CELL_KEYS = ["cell_x", "cell_y"]

# Coordinates have at most nine digits, so a point packs into one integer that sorts like (x, y).
_COORDINATE_BITS = 30

# Above this point count, an extra pass over a finer grid saves more work than it adds.
_MANY_POINTS = 500_000


def cluster_points(
    points: DataFrame, radius: int = 500, min_rows: int = 5, one_in: int = 2000
) -> DataFrame:
    """Assign each point a role and a cluster, identified by the cluster's smallest core point.

    A core point has at least ``min_rows`` rows, and at least 1 / ``one_in`` of all rows, within
    ``radius``.
    """
    points, metrics = materialize_with_metrics(
        points, points=F.count("*"), rows=F.sum("count")
    )
    threshold = max(min_rows, -(-(metrics["rows"] or 0) // one_in))
    cell_size = clique_cell_size(radius)
    cell_sizes = (
        [cell_size, cell_size // 8 + 1]
        if metrics["points"] > _MANY_POINTS
        else [cell_size]
    )
    core = materialize(_find_core_points(points, radius, threshold, cell_sizes))
    node = F.min(_packed(F.col("x"), F.col("y"))).alias("node")
    tree = BoxTree.of(core, [], cell_size, F.struct("x", "y"), node)
    border = _with_nearest_cell(
        points.join(core, ["x", "y"], "left_anti"), tree, radius
    )
    roles = core.select(
        "x", "y", *grid_cell(cell_size), F.lit("core").alias("point_role")
    ).unionByName(border.withColumn("point_role", F.lit("border")))
    clustered = roles.join(
        materialize_for_join(_assign_cell_clusters(tree, radius)), _CELL_KEYS
    )
    return points.join(clustered, ["x", "y"], "left").select(
        "x",
        "y",
        "count",
        F.coalesce("point_role", F.lit("noise")).alias("point_role"),
        F.shiftright("cluster", _COORDINATE_BITS).alias("cluster_x"),
        (F.col("cluster") % 2**_COORDINATE_BITS).alias("cluster_y"),
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each report location as core, border or noise, along with its cluster."""
    return cluster_points(point_counts(read_incidents(spark, data_dir)))


def _find_core_points(
    points: DataFrame, radius: int, threshold: int, cell_sizes: list[int]
) -> DataFrame:
    """Find core points per box, retrying unresolved points on finer grids and then individually.

    Boxes entirely within ``radius`` of a point's box give a lower bound on its neighbour count.
    Boxes at least partly within ``radius`` give an upper bound.
    """
    row_count = F.col("other_box.rows")
    guaranteed_rows = F.when(
        max_squared_distance(F.col("box"), F.col("other_box")) <= radius**2, row_count
    ).otherwise(0)
    unresolved, core_dfs = points, []
    for cell_size in cell_sizes:
        unresolved = unresolved.select("x", "y", *grid_cell(cell_size))
        query_boxes = unresolved.groupBy(*_CELL_KEYS).agg(bounding_box().alias("box"))
        all_boxes = points.groupBy(*grid_cell(cell_size)).agg(
            bounding_box(F.sum("count").alias("rows")).alias("other_box")
        )
        bounds = (
            join_neighbouring_boxes(
                query_boxes, all_boxes.drop(*_CELL_KEYS), cell_size, radius
            )
            .groupBy(*_CELL_KEYS)
            .agg(F.sum(guaranteed_rows).alias("least"), F.sum(row_count).alias("most"))
        )
        candidates = unresolved.join(
            materialize_for_join(bounds.filter(F.col("most") >= threshold)), _CELL_KEYS
        )
        core_dfs.append(candidates.filter(F.col("least") >= threshold).select("x", "y"))
        unresolved = candidates.filter(F.col("least") < threshold)
    exact_counts = _with_neighbour_counts(unresolved, points, radius)
    return reduce(
        DataFrame.union,
        core_dfs,
        exact_counts.filter(F.col("rows") >= threshold).select("x", "y"),
    )


def _packed(x: Column, y: Column) -> Column:
    return F.shiftleft(x, _COORDINATE_BITS) + y


def _squared_distance_to(point: Column) -> Column:
    return squared_length(point.x - F.col("x"), point.y - F.col("y"))


def _join_candidate_boxes(points: DataFrame, tree: BoxTree, radius: int) -> DataFrame:
    """Join each point, as a ``box``, to every top-level ``other_box`` that may hold a neighbour."""
    query_boxes = points.select(point_extent(F.struct("x", "y")).alias("box"))
    candidates = join_neighbouring_boxes(
        query_boxes, tree.top.toDF("other_box"), clique_cell_size(radius), radius
    )
    return candidates.select("x", "y", "box", "other_box")


def _with_neighbour_counts(
    query_points: DataFrame, points: DataFrame, radius: int
) -> DataFrame:
    """Compute exact neighbour counts, expanding only boxes that are partly within ``radius``."""
    total_rows = F.sum("count").alias("rows")
    tree = BoxTree.of(
        points, [], clique_cell_size(radius), F.struct("x", "y", "count"), total_rows
    )
    point, box = F.col("box"), F.col("other_box")
    is_partial_overlap = max_squared_distance(point, box) > radius**2
    candidates = _join_candidate_boxes(query_points, tree, radius)
    for level in tree.levels:
        candidates = expand_children(candidates, "other_box", level, is_partial_overlap)
        candidates = candidates.filter(min_squared_distance(point, box) <= radius**2)
    neighbour = F.col("spot")
    row_count = F.when(neighbour.isNull(), F.col("rows")).when(
        _squared_distance_to(neighbour) <= radius**2, neighbour["count"]
    )
    return (
        candidates.select(
            "x",
            "y",
            box.rows.alias("rows"),
            F.when(is_partial_overlap, box.spots).alias("spots"),
        )
        .withColumn("spot", F.explode_outer("spots"))
        .groupBy("x", "y")
        .agg(F.sum(row_count).alias("rows"))
    )


def _with_nearest_cell(points: DataFrame, tree: BoxTree, radius: int) -> DataFrame:
    """Return the points within ``radius`` of a tree point, with the nearest one's grid cell.

    A box is pruned when its minimum distance exceeds another box's maximum distance, since it
    cannot contain the nearest neighbour.
    """
    point, box = F.col("box"), F.col("other_box")
    upper_bound = F.min(max_squared_distance(point, box)).over(
        Window.partitionBy("x", "y")
    )

    def prune_boxes(candidates: DataFrame) -> DataFrame:
        bounded = candidates.withColumn("bound", F.least(upper_bound, F.lit(radius**2)))
        return bounded.filter(min_squared_distance(point, box) <= F.col("bound"))

    extents = tree.without_spots()
    candidates = prune_boxes(_join_candidate_boxes(points, extents, radius))
    for level in extents.levels:
        candidates = prune_boxes(
            expand_children(candidates, "other_box", level, F.lit(True))
        )
    candidates = candidates.select("x", "y", "other_box.path").join(
        broadcast_if_small(tree.leaves()), "path"
    )
    distances = F.transform(
        "spots",
        lambda neighbour: F.struct(
            _squared_distance_to(neighbour).alias("far"), neighbour.alias("spot")
        ),
    )
    nearest = candidates.groupBy("x", "y").agg(
        F.min(F.array_min(distances)).alias("nearest")
    )
    return (
        nearest.filter(F.col("nearest.far") <= radius**2)
        .select(F.struct("x", "y").alias("point"), "nearest.spot.*")
        .select("point.*", *grid_cell(clique_cell_size(radius)))
    )


def _assign_cell_clusters(tree: BoxTree, radius: int) -> DataFrame:
    cell_size = clique_cell_size(radius)
    box_pairs = join_neighbouring_boxes(
        tree.top, tree.top.toDF("other_box"), cell_size, radius
    )
    edges = find_box_edges(tree, box_pairs.filter("box.node < other_box.node"), radius)
    return (
        tree.top.select(
            "box.node", F.col("box.west").alias("x"), F.col("box.south").alias("y")
        )
        .join(connected_components(edges), "node", "left")
        .select(*grid_cell(cell_size), F.coalesce("component", "node").alias("cluster"))
    )
