"""Point-in-polygon joins using a grid index of the polygons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geometry import cell_index, polygon_contains, polygon_edges
from blotter.operators.bounded import materialize_for_join

# The largest polygon spans this many cells, so the polygon count bounds the index size.
_CELLS_ACROSS = 12
_CELL_COLUMNS = ["_cell_x", "_cell_y"]


def with_enclosing_polygon(
    points: DataFrame, polygons: DataFrame, label_col: str
) -> DataFrame:
    """Add ``enclosing``: the smallest ``label_col`` value whose ``boundary`` contains ``x``, ``y``.

    Points on a boundary count as inside. Rows outside all polygons or without coordinates get null.
    Each row joins to one index cell, so there is no fan-out or re-aggregation, and edge tests run
    only for cells that a boundary may cross.
    """
    polygons = polygons.filter(F.col(label_col).isNotNull() & (F.size("boundary") > 0))
    extent = F.greatest(
        *(F.array_max(axis) - F.array_min(axis) for axis in _boundary_coordinates())
    )
    side = (polygons.agg(F.max(extent)).first()[0] or 0) // _CELLS_ACROSS + 1
    x, y = F.col("x"), F.col("y")
    containing = F.filter(
        "_outlines", lambda polygon: polygon_contains(polygon.edges, x, y)
    )
    min_label = F.least("_covering", F.array_min(containing.label))
    return (
        points.withColumns(
            {"_cell_x": cell_index(x, side), "_cell_y": cell_index(y, side)}
        )
        .join(
            materialize_for_join(_build_grid_index(polygons, label_col, side)),
            _CELL_COLUMNS,
            "left",
        )
        .select(*points.columns, min_label.alias("enclosing"))
    )


def _boundary_coordinates() -> tuple[Column, Column]:
    return F.col("boundary.x"), F.col("boundary.y")


def _build_grid_index(polygons: DataFrame, label_col: str, side: int) -> DataFrame:
    """Map each cell to the smallest label fully covering it and any boundaries that may cross it."""
    cells = polygons.withColumn("edges", polygon_edges(F.col("boundary")))
    for name, axis in zip(_CELL_COLUMNS, _boundary_coordinates()):
        span = F.sequence(
            cell_index(F.array_min(axis), side), cell_index(F.array_max(axis), side)
        )
        cells = cells.withColumn(name, F.explode(span))
    west, south = (F.col(name) * side for name in _CELL_COLUMNS)

    def may_intersect_ray(edge: Column) -> Column:
        overlaps_y_range = (edge.y2 >= south) & (edge.y1 < south + side)
        return overlaps_y_range & (F.greatest(edge.x1, edge.x2) >= west)

    crossed = F.exists("edges", lambda edge: F.least(edge.x1, edge.x2) < west + side)
    boundary = F.struct(F.col(label_col).alias("label"), "edges")
    return (
        cells.withColumn("edges", F.filter("edges", may_intersect_ray))
        .withColumn("crossed", crossed)
        .withColumn(
            "covered", ~F.col("crossed") & polygon_contains(F.col("edges"), west, south)
        )
        .groupBy(*_CELL_COLUMNS)
        .agg(
            F.min(F.when(F.col("covered"), F.col(label_col))).alias("_covering"),
            F.collect_list(F.when(F.col("crossed"), boundary)).alias("_outlines"),
        )
    )
