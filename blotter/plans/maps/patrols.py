"""Place patrol bases and posts near demand using k-means and greedy maximum coverage."""

from collections import Counter
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.operators.bounded import collect_at_most, create_literal_df
from blotter.operators.fields import point_counts
from blotter.operators.proximity import Site, with_nearest_site, within_reach_of_sites
from blotter.plans.maps.facilities import get_geocoded_facilities, collect_station_sites
from blotter.sources.datasets import read_dataset, read_incidents
from blotter.storage import materialize


def run_kmeans(
    points: DataFrame, centroids: list[Site], max_iterations: int = 10
) -> DataFrame:
    """Run Lloyd's k-means on count-weighted points from the given centroids, preserving their ids.

    Coordinates are summed as exact integers, so the result does not depend on partitioning.
    """
    points = materialize(points)
    weight = F.col("count").cast("decimal(18, 0)")
    sum_exprs = [F.sum("count"), F.sum(weight * F.col("x")), F.sum(weight * F.col("y"))]
    counts: dict[int, int] = {}
    for _ in range(max_iterations):
        clusters = (
            with_nearest_site(points, centroids)
            .groupBy("site_id")
            .agg(*sum_exprs)
            .collect()
        )
        counts = {site_id: count for site_id, count, _, _ in clusters}
        means = {
            key: Site(key, int(x) / count, int(y) / count)
            for key, count, x, y in clusters
        }
        new_centroids = [
            means.get(centroid.site_id, centroid) for centroid in centroids
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return create_literal_df(
        points.sparkSession,
        [(*centroid, counts.get(centroid.site_id, 0)) for centroid in centroids],
        "facility_id long, x double, y double, count long",
    )


def select_patrol_posts(
    points: DataFrame,
    facilities: DataFrame,
    max_posts: int = 20,
    radius: int = 2000,
    shortlist: int = 200,
) -> DataFrame:
    """Select posts by greedy maximum coverage, each covering the most still-uncovered reports.

    Points covered by the same facilities are grouped into one region, so the region count is
    bounded by the arrangement of coverage circles. One pass usually selects every post (see
    :func:`_select_next_posts`). The ``shortlist`` size affects performance but never the result.
    """
    sites = get_geocoded_facilities(facilities).select(
        "facility_id", "site_x", "site_y"
    )
    regions = materialize(
        within_reach_of_sites(points, sites, radius)
        .groupBy("x", "y", "count")
        .agg(F.sort_array(F.collect_list("facility_id")).alias("in_reach"))
        .groupBy("in_reach")
        .agg(F.sum("count").alias("rows"))
    )
    gains: dict[int, int] = {}
    while len(gains) < max_posts:
        uncovered = regions.filter(
            ~F.arrays_overlap("in_reach", _id_array(list(gains)))
        )
        selected = _select_next_posts(uncovered, max_posts - len(gains), shortlist)
        if not selected:
            break
        gains.update(selected)
    return create_literal_df(
        points.sparkSession,
        zip(range(1, max_posts + 1), gains, gains.values(), accumulate(gains.values())),
        "pick int, facility_id long, new_rows long, covered_rows long",
    )


def patrol_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patrol centres with up to ten k-means iterations, seeded at the police stations."""
    stations = collect_station_sites(read_dataset(spark, data_dir, "facilities"))
    return run_kmeans(point_counts(read_incidents(spark, data_dir)), stations)


def patrol_post_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to 20 facilities to maximise the reports covered within 2,000 feet."""
    return select_patrol_posts(
        point_counts(read_incidents(spark, data_dir)),
        read_dataset(spark, data_dir, "facilities"),
    )


def _select_next_posts(
    uncovered: DataFrame, max_posts: int, shortlist: int
) -> dict[int, int]:
    """Return the next posts that the shortlist alone determines, in order, with their gains.

    Marginal gains never increase, so the best shortlisted candidate is the global greedy choice as
    long as it outranks the initial gain of the best candidate outside the shortlist.
    """
    ranking = (
        uncovered.select(F.explode("in_reach").alias("facility_id"), "rows")
        .groupBy("facility_id")
        .agg(F.sum("rows").alias("gain"))
        .orderBy(F.desc("gain"), "facility_id")
        .take(shortlist + 1)
    )
    shortlist_ids = [row.facility_id for row in ranking[:shortlist]]
    excluded = ranking[shortlist:]
    region_counts = uncovered.groupBy(
        F.array_intersect("in_reach", _id_array(shortlist_ids))
    ).sum("rows")
    # An arrangement of n circles has fewer than 4n^2 + 2 faces, edges and vertices.
    regions = collect_at_most(region_counts, 4 * shortlist**2 + 2, "regions")
    selected: dict[int, int] = {}
    while len(selected) < max_posts:
        best = min(
            [*_compute_coverage_gains(regions).items(), *excluded],
            key=_candidate_sort_key,
            default=None,
        )
        if best is None or best in excluded:
            break
        facility_id, gain = best
        selected[facility_id] = gain
        regions = [
            (ids, row_count) for ids, row_count in regions if facility_id not in ids
        ]
    return selected


def _compute_coverage_gains(regions: list[Row]) -> Counter:
    gains: Counter = Counter()
    for facility_ids, row_count in regions:
        gains.update(dict.fromkeys(facility_ids, row_count))
    return gains


def _candidate_sort_key(candidate: tuple[int, int]) -> tuple[int, int]:
    facility_id, gain = candidate
    return -gain, facility_id


def _id_array(ids: list[int]) -> Column:
    return F.lit(np.array(ids, dtype=np.int64))
