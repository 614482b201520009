"""A hierarchical spatial index that stores the points of each grid cell as one row, or box.

Comparing two bounding boxes often resolves a predicate for all their points at once, so the cost
scales with map area rather than point count. A sparse box stores its points inline. A dense box is
subdivided into child boxes, which are expanded only when the bounding box check is
inconclusive.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import grid_cell, squared_length
from blotter.operators.bounded import broadcast_if_small
from blotter.operators.fields import with_pushdown_barrier
from blotter.operators.proximity import within_reach
from blotter.storage import materialize, materialize_with_metrics

# Maximum number of points stored in a single row.
MAX_SPOTS = 128


@dataclass(frozen=True)
class BoxTree:
    """A tree of ``top`` boxes and, per level, the ``child`` boxes of each dense ``parent``.

    Each box holds its bounds, its ``path`` from the top level, any extra aggregates, and its points
    in ``spots``, which is null if the box was subdivided.
    """

    top: DataFrame
    levels: list[DataFrame]

    @classmethod
    def of(
        cls,
        points: DataFrame,
        keys: Sequence[str],
        side: int,
        point: Column,
        *aggregates: Column
    ) -> Self:
        """Build a tree from materialized, distinct ``x``, ``y`` points by key and grid cell."""
        points = points.withColumn("path", F.to_json(F.struct(*keys, *grid_cell(side))))
        points = points.withColumn("parent", F.lit(""))
        levels = []
        is_leaf = F.col("is_crowded").isNull()
        leaf_points = F.when(
            F.every(is_leaf), F.collect_list(F.when(is_leaf, point))
        ).alias("spots")
        box = bounding_box(F.col("path"), *aggregates, leaf_points).alias("box")
        while True:
            density = points.groupBy("path").agg(
                (F.count("*") > MAX_SPOTS).alias("is_crowded")
            )
            dense, metrics = materialize_with_metrics(
                density.filter("is_crowded"), boxes=F.count("*")
            )
            points = points.join(broadcast_if_small(dense), "path", "left")
            levels.append(materialize(points.groupBy(*keys, "parent", "path").agg(box)))
            if not metrics["boxes"]:
                break
            side = -(-side // 4)
            path = F.concat_ws(" ", "path", *grid_cell(side))
            points = points.filter("is_crowded").drop("is_crowded")
            points = materialize(
                points.withColumns({"parent": F.col("path"), "path": path})
            )
        children = (
            level.select("parent", F.col("box").alias("child")) for level in levels[1:]
        )
        return cls(
            levels[0].select(*keys, "box"), list(map(broadcast_if_small, children))
        )

    def without_spots(self) -> Self:
        """Return the tree without its ``spots`` arrays, to reduce shuffle size."""
        top = self.top.withColumn("box", F.col("box").dropFields("spots"))
        child = F.col("child").dropFields("spots")
        return type(self)(
            top, [level.withColumn("child", child) for level in self.levels]
        )

    def leaves(self) -> DataFrame:
        """Return the ``path`` and ``spots`` of every leaf box."""
        boxes = [
            self.top.select("box"),
            *(level.select("child") for level in self.levels),
        ]
        return reduce(DataFrame.union, boxes).select("box.path", "box.spots").dropna()


def expand_children(
    rows: DataFrame, box_col: str, level: DataFrame, condition: Column
) -> DataFrame:
    """Expand each row matching ``condition`` into one row per child box in ``level``, if any."""
    expanded = rows.join(
        level, (F.col(box_col)["path"] == F.col("parent")) & condition, "left"
    )
    return expanded.withColumn(box_col, F.coalesce("child", box_col)).drop(
        "parent", "child"
    )


def clique_cell_size(radius: int) -> int:
    """Return the largest cell size whose integer points are all pairwise within ``radius``."""
    return math.isqrt(radius * radius // 2) + 1


def bounding_box(*aggregates: Column) -> Column:
    """Aggregate ``x``, ``y`` points into a struct of their bounds and any extra aggregates."""
    return F.struct(
        F.min("x").alias("west"),
        F.max("x").alias("east"),
        F.min("y").alias("south"),
        F.max("y").alias("north"),
        *aggregates,
    )


def min_squared_distance(left: Column, right: Column) -> Column:
    """Return a lower bound on the squared distance between points in two bounding boxes."""
    dx = F.greatest(right.west - left.east, left.west - right.east, F.lit(0))
    dy = F.greatest(right.south - left.north, left.south - right.north, F.lit(0))
    return squared_length(dx, dy)


def max_squared_distance(left: Column, right: Column) -> Column:
    """Return an upper bound on the squared distance between points in two bounding boxes."""
    dx = F.greatest(right.east - left.west, left.east - right.west)
    dy = F.greatest(right.north - left.south, left.north - right.south)
    return squared_length(dx, dy)


def join_neighbouring_boxes(
    ours: DataFrame, theirs: DataFrame, side: int, radius: int, on: Sequence[str] = ()
) -> DataFrame:
    """Join each ``box`` to every ``other_box`` whose bounds are within ``radius`` of its own."""
    ours = ours.withColumns({"x": F.col("box.west"), "y": F.col("box.south")})
    theirs = theirs.withColumns(
        {"site_x": F.col("other_box.west"), "site_y": F.col("other_box.south")}
    )
    corner_radius = radius + math.ceil((side - 1) * math.sqrt(2))
    return within_reach(ours, theirs, corner_radius, on).filter(
        min_squared_distance(F.col("box"), F.col("other_box")) <= radius**2
    )


def find_box_edges(
    tree: BoxTree,
    neighbours: DataFrame,
    radius: int,
    condition: Callable[[Column, Column], Column] = lambda left, right: F.lit(True),
) -> DataFrame:
    """Return edges ``a``, ``b`` between the ``node`` ids of top boxes with points in ``radius``.

    The point pair must also satisfy ``condition``, which must hold for two boxes whenever it holds
    for any pair of their points. Boxes are expanded only until an edge links their nodes.
    """
    left, right = F.col("box"), F.col("other_box")

    def points_near(box: Column, other: Column) -> Column:
        return F.filter(
            box.spots,
            lambda point: min_squared_distance(point_extent(point), other) <= radius**2,
        )

    def is_match(point: Column, other: Column) -> Column:
        within_radius = (
            squared_length(point.x - other.x, point.y - other.y) <= radius**2
        )
        return condition(point, other) & within_radius

    def classify_pairs(pairs: DataFrame) -> DataFrame:
        """Drop unlinked pairs and set ``linked`` to true if confirmed or null if unresolved."""
        pairs = pairs.filter(
            (min_squared_distance(left, right) <= radius**2) & condition(left, right)
        )
        pairs = pairs.withColumns(
            {"ours": points_near(left, right), "theirs": points_near(right, left)}
        )
        has_match = F.exists(
            "ours", lambda p: F.exists("theirs", lambda q: is_match(p, q))
        )
        linked = (max_squared_distance(left, right) <= radius**2) | has_match
        pairs = with_pushdown_barrier(pairs, ["ours", "theirs"]).withColumn(
            "linked", linked
        )
        is_unresolved = F.col("linked").isNull()
        boxes = [
            F.when(is_unresolved, F.col(name)).alias(name)
            for name in ("box", "other_box")
        ]
        pairs = with_pushdown_barrier(pairs, ["linked"]).filter(
            is_unresolved | F.col("linked")
        )
        return pairs.select("a", "b", "linked", *boxes)

    candidates = neighbours.withColumns({"a": left.node, "b": right.node})
    pairs, edges = classify_pairs(candidates.filter("a != b")), []
    for level in tree.levels:
        pairs = materialize(pairs)
        edges.append(pairs.filter("linked").select("a", "b").distinct())
        pairs = pairs.filter("linked IS NULL").join(edges[-1], ["a", "b"], "left_anti")
        for name in ("box", "other_box"):
            pairs = expand_children(pairs, name, level, F.lit(True))
        pairs = classify_pairs(pairs)
    return reduce(DataFrame.union, edges, pairs.select("a", "b"))


def point_extent(point: Column) -> Column:
    """Return the bounding box of a single point."""
    x, y = point.x, point.y
    return F.struct(
        x.alias("west"), x.alias("east"), y.alias("south"), y.alias("north")
    )
