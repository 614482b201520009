"""Planar geometry in feet. Integer input is handled exactly, without floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cell_index(coordinate: Column | str, cell_size: int | float) -> Column:
    """Return the index, along one axis, of the grid cell containing the coordinate."""
    value = F.col(coordinate) if isinstance(coordinate, str) else coordinate
    return F.floor(value / cell_size)


def grid_cell(cell_size: int) -> list[Column]:
    """Return the grid indexes ``cell_x`` and ``cell_y`` for columns ``x`` and ``y``."""
    return [
        cell_index(axis, cell_size).cast("int").alias(f"cell_{axis}")
        for axis in ("x", "y")
    ]


def explode_neighbour_indexes(index: Column, radius: int) -> Column:
    """Explode into one row per index from ``index - radius`` to ``index + radius``, inclusive."""
    return F.explode(F.sequence(index - radius, index + radius))


def squared_length(dx: Column, dy: Column) -> Column:
    """Return the squared Euclidean length of an offset."""
    return dx * dx + dy * dy


def polygon_edges(vertices: Column) -> Column:
    """Return the edges ``(x1, y1, x2, y2)`` of a vertex ring, oriented so that ``y1 <= y2``."""

    def build_edge(start: Column, index: Column) -> Column:
        end = F.get(vertices, (index + 1) % F.size(vertices))
        low = F.when(start.y <= end.y, start).otherwise(end)
        high = F.when(start.y <= end.y, end).otherwise(start)
        return F.struct(
            low.x.alias("x1"), low.y.alias("y1"), high.x.alias("x2"), high.y.alias("y2")
        )

    return F.transform(vertices, build_edge)


def polygon_contains(edges: Column, x: Column, y: Column) -> Column:
    """Test whether a point is inside a polygon or on its boundary, given its :func:`polygon_edges`.

    Uses ray casting: an eastward ray from an interior point crosses the boundary an odd number of
    times. Edges that cannot intersect the point or its ray may be omitted from ``edges``.
    """

    def count_crossing(crossings: Column, edge: Column) -> Column:
        side = (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (x - edge.x1)
        on_edge = (side == 0) & x.between(
            F.least(edge.x1, edge.x2), F.greatest(edge.x1, edge.x2)
        )
        return (
            F.when(~y.between(edge.y1, edge.y2), crossings)
            .when(on_edge, F.lit(None))
            .when((side > 0) & (y < edge.y2), crossings + 1)
            .otherwise(crossings)
        )

    # A boundary point sets the count to null, which propagates through the remaining edges.
    return F.coalesce(
        F.aggregate(edges, F.lit(0), count_crossing) % 2 == 1, F.lit(True)
    )
