"""Link offenses of the same category into candidate series by proximity in space and time.

Space and time are partitioned into boxes small enough that all reports in a box are linked. Each
box is one graph node, identified by its smallest report id, so graph size is bounded by the area
and date range regardless of report density. One close pair of reports is enough to link two
neighbouring boxes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geometry import grid_cell
from blotter.operators.bounded import broadcast_if_small, materialize_for_join
from blotter.operators.boxes import (
    BoxTree,
    clique_cell_size,
    find_box_edges,
    join_neighbouring_boxes,
)
from blotter.operators.components import connected_components
from blotter.operators.fields import field, select_typed_fields
from blotter.sources.datasets import read_incidents
from blotter.storage import materialize

SERIAL_CATEGORIES = ("BURGLARY", "ROBBERY", "VEHICLE THEFT", "ARSON")

_BOX_KEYS = ["category", "slot", "cell_x", "cell_y"]


def link_series(
    incidents: DataFrame,
    categories: Sequence[str] = SERIAL_CATEGORIES,
    radius: int = 1000,
    days: int = 7,
) -> DataFrame:
    """Link same-category reports within ``radius`` feet and ``days`` days into series."""
    cell_size = clique_cell_size(radius)
    filtered_incidents = incidents.filter(field("category").isin(list(categories)))
    reports = materialize(
        select_typed_fields(
            filtered_incidents, ["id", "category", "day_number", "x", "y"]
        ).select(
            "*",
            F.floor(F.col("day_number") / (days + 1)).alias("slot"),
            *grid_cell(cell_size),
        )
    )
    tree = _boxes(reports, cell_size)
    corners = tree.top.withColumns({"x": F.col("box.west"), "y": F.col("box.south")})
    nodes = broadcast_if_small(
        corners.select("category", "slot", *grid_cell(cell_size), "box.node")
    )
    report_nodes = reports.join(nodes, _BOX_KEYS).select("id", "node")
    node_ranges = materialize(
        report_nodes.groupBy("id").agg(
            F.min("node").alias("node"), F.max("node").alias("last_node")
        )
    )
    # A report with versions in several boxes adds edges between those boxes.
    multi_node_ids = node_ranges.filter("node != last_node").select(
        "id", F.col("node").alias("a")
    )
    shared_id_edges = report_nodes.join(
        broadcast_if_small(multi_node_ids), "id"
    ).select("a", "node")
    components = connected_components(
        _build_edges(tree, radius, days).union(shared_id_edges)
    )
    series = node_ranges.join(materialize_for_join(components), "node", "left").select(
        "id", F.coalesce("component", "node").alias("series_id")
    )
    series_sizes = series.groupBy("series_id").agg(F.count("*").alias("series_size"))
    return series.join(materialize_for_join(series_sizes), "series_id").select(
        "id", "series_id", "series_size"
    )


def linked_incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate series of burglaries, robberies, vehicle thefts and arsons."""
    return link_series(read_incidents(spark, data_dir))


def _boxes(reports: DataFrame, cell_size: int) -> BoxTree:
    """Build a box tree of distinct points, with the first and last day of each box and point."""
    aggregations = [
        F.min("node").alias("node"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
    day = F.col("day_number")
    keys = ["category", "slot"]
    intervals = reports.withColumns({"node": F.col("id"), "first": day, "last": day})
    points = materialize(intervals.groupBy(*keys, "x", "y").agg(*aggregations))
    return BoxTree.of(
        points, keys, cell_size, F.struct("x", "y", "first", "last"), *aggregations
    )


def _build_edges(tree: BoxTree, radius: int, days: int) -> DataFrame:
    """Build edges from each box to linked boxes in the same or the next time slot."""
    earlier = tree.top.withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1)))
    later = tree.top.withColumnRenamed("box", "other_box")
    box_pairs = join_neighbouring_boxes(
        earlier, later, clique_cell_size(radius), radius, on=["slot", "category"]
    )
    return find_box_edges(
        tree, box_pairs, radius, lambda a, b: b["first"] - a["last"] <= days
    )
