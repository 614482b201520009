"""Grid-based distance joins. Callers deduplicate points first to avoid skew."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geometry import (
    cell_index,
    explode_neighbour_indexes,
    squared_length,
)
from blotter.operators.bounded import (
    broadcast_if_small,
    materialize_for_join,
    create_literal_df,
)
from blotter.storage import materialize_with_metrics

# Up to this many sites are inlined in one expression; larger sets use the grid index.
MAX_INLINE_SITES = 200

_GRID_COLUMNS = ["_grid_x", "_grid_y"]

# Each level of the hierarchical nearest-site search subdivides a cell into 8 x 8 children.
_BITS_PER_LEVEL = 3


class Site(NamedTuple):
    """A map location with an id."""

    site_id: int
    x: float
    y: float


def within_reach_of_sites(
    points: DataFrame, sites: DataFrame, radius: int
) -> DataFrame:
    """Join points ``x``, ``y`` to a much smaller set of ``site_x``, ``site_y`` within ``radius``.

    Only the sites are replicated to neighbouring cells, and they are broadcast if small enough.
    """
    for axis in ("x", "y"):
        points = points.withColumn(f"_grid_{axis}", cell_index(axis, radius))
        neighbour_index = explode_neighbour_indexes(
            cell_index(f"site_{axis}", radius), 1
        )
        sites = sites.withColumn(f"_grid_{axis}", neighbour_index)
    return _filter_within_radius(
        points.join(materialize_for_join(sites), _GRID_COLUMNS), radius
    )


def within_reach(
    points: DataFrame, sites: DataFrame, radius: int, on: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`within_reach_of_sites`, but for inputs of similar size.

    Points are replicated across three grid columns and sites across three grid rows. Each candidate
    pair then matches in exactly one cell, using six copies instead of ten.
    """
    points = points.withColumn(
        "_grid_x", explode_neighbour_indexes(cell_index("x", radius), 1)
    )
    points = points.withColumn("_grid_y", cell_index("y", radius))
    sites = sites.withColumn("_grid_x", cell_index("site_x", radius))
    sites = sites.withColumn(
        "_grid_y", explode_neighbour_indexes(cell_index("site_y", radius), 1)
    )
    return _filter_within_radius(
        points.join(sites.hint("merge"), [*_GRID_COLUMNS, *on]), radius
    )


def with_nearest_site(points: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Add the nearest ``site_id`` and its ``squared_distance``, breaking ties by smallest id.

    ``points`` must be distinct. The result is empty if there are no sites.
    """
    if not sites:
        null_long = F.lit(None).cast("long")
        return points.limit(0).withColumns(
            {"site_id": null_long, "squared_distance": null_long}
        )
    if len(sites) > MAX_INLINE_SITES:
        all_integers = all(
            isinstance(x, int) and isinstance(y, int) for _, x, y in sites
        )
        ddl = "site_id long, site_x {0}, site_y {0}".format(
            "long" if all_integers else "double"
        )
        return search_nearest_site(
            points, create_literal_df(points.sparkSession, sites, ddl)
        )
    sites = sorted(sites)
    # A single SQL string is much faster to build than hundreds of Column operations.
    distances = ", ".join(
        f"{_squared_diff_sql('x', x)} + {_squared_diff_sql('y', y)}"
        for _, x, y in sites
    )
    ids = ", ".join(f"{int(site.site_id)}L" for site in sites)
    min_distance = F.array_min("_distances")
    nearest_position = F.array_position("_distances", min_distance).cast("int")
    return points.withColumn("_distances", F.expr(f"array({distances})")).select(
        *points.columns,
        F.element_at(F.expr(f"array({ids})"), nearest_position).alias("site_id"),
        min_distance.alias("squared_distance"),
    )


def search_nearest_site(
    points: DataFrame, sites: DataFrame, radius: int = 1000
) -> DataFrame:
    """Like :func:`with_nearest_site`, but for a non-empty, materialized sites table of any size.

    Most points match a site within ``radius``. The rest fall back to :func:`join_candidate_sites`.
    """
    closest = F.min(
        F.when(F.col("site_id").isNotNull(), F.struct("squared_distance", "site_id"))
    )
    is_unmatched = F.col("closest").isNull()
    first_pass, metrics = materialize_with_metrics(
        within_reach(points, sites, radius)
        .unionByName(points, allowMissingColumns=True)
        .groupBy(points.columns)
        .agg(closest.alias("closest")),
        unmatched=F.count_if(is_unmatched),
    )
    matched = first_pass.filter(~is_unmatched)
    if metrics["unmatched"]:
        candidates = join_candidate_sites(
            first_pass.filter(is_unmatched).drop("closest"), sites, radius
        )
        matched = matched.union(candidates.groupBy(points.columns).agg(closest))
    return matched.select(*points.columns, "closest.*")


def join_candidate_sites(points: DataFrame, sites: DataFrame, side: int) -> DataFrame:
    """Join each point to the sites in cells of size ``side`` that may contain its nearest site.

    A branch-and-bound search descends from one cell covering all sites. It prunes cells whose
    bounds are farther away than a site in another cell, so distant points join only outer cells.
    """
    x, y, site_x, site_y, box = map(F.col, ("x", "y", "site_x", "site_y", "_box"))
    extent = [
        F.min(site_x).alias("west"),
        F.max(site_x).alias("east"),
        F.min(site_y).alias("south"),
        F.max(site_y).alias("north"),
    ]
    ((west, east, south, north),) = sites.agg(*extent).collect()
    cells_across = int(max(east - west, north - south) / side) + 1

    def cell_key(level: int) -> Column:
        indexes = (
            cell_index(offset, side) for offset in (site_x - west, site_y - south)
        )
        return F.array(
            *(F.shiftright(index, level * _BITS_PER_LEVEL) for index in indexes)
        )

    lower_bound = squared_length(
        F.greatest(box.west - x, x - box.east, F.lit(0)),
        F.greatest(box.south - y, y - box.north, F.lit(0)),
    )
    upper_bound = squared_length(x - box.member.site_x, y - box.member.site_y)
    is_candidate = lower_bound <= F.min(upper_bound).over(Window.partitionBy("x", "y"))
    frontier = points.withColumn("_cell", F.lit([0, 0]).cast("array<long>"))
    for level in reversed(
        range(math.ceil(cells_across.bit_length() / _BITS_PER_LEVEL))
    ):
        children = sites.groupBy(
            cell_key(level + 1).alias("_cell"), cell_key(level).alias("_child")
        ).agg(
            F.struct(*extent, F.min(F.struct(site_x, site_y)).alias("member")).alias(
                "_box"
            )
        )
        frontier = (
            frontier.join(materialize_for_join(children), "_cell")
            .select(
                *points.columns,
                F.col("_child").alias("_cell"),
                is_candidate.alias("_is_open"),
            )
            .filter("_is_open")
            .drop("_is_open")
        )
    candidates = frontier.join(
        broadcast_if_small(sites.withColumn("_cell", cell_key(0))), "_cell"
    )
    return _with_distance(candidates.drop("_cell"))


def _squared_diff_sql(axis: str, coordinate: float) -> str:
    literal = (
        f"{coordinate}L" if isinstance(coordinate, int) else f"{float(coordinate)!r}D"
    )
    return f"({axis} - {literal}) * ({axis} - {literal})"


def _with_distance(candidates: DataFrame) -> DataFrame:
    distance = squared_length(
        F.col("x") - F.col("site_x"), F.col("y") - F.col("site_y")
    )
    return candidates.withColumn("squared_distance", distance)


def _filter_within_radius(candidates: DataFrame, radius: int) -> DataFrame:
    within_radius = F.col("squared_distance") <= min(radius * radius, 2**63 - 1)
    return _with_distance(candidates.drop(*_GRID_COLUMNS)).filter(within_radius)
