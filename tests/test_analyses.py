"""Test analysis boundary conditions, ties and parameters not covered by the predefined queries."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from blotter.operators import boxes
from blotter.operators.fields import point_counts
from blotter.plans.changes.clearance import arrest_curves
from blotter.plans.dashboards.districts import get_comparison_periods
from blotter.plans.dashboards.release import (
    POOLED,
    UNKNOWN,
    pool_small_counts,
    public_release_counts,
)
from blotter.plans.maps.patrols import select_patrol_posts
from blotter.plans.patterns import density, near_repeats
from blotter.plans.patterns.density import cluster_points
from blotter.plans.patterns.linking import link_series
from blotter.plans.patterns.near_repeats import count_near_repeat_pairs
from blotter.plans.quality.duplicates import find_suspected_duplicates
from blotter.plans.trends.areas import detect_spikes
from blotter.plans.trends.seasons import detect_change_points
from blotter.session import session_settings
from blotter.sources.datasets import read_dataset, read_incidents
from tests.support import (
    assert_same_rows,
    get_dataset_dir,
    make_df,
    message,
    report,
    collect_sorted_rows,
)

START = datetime(2020, 1, 1)


def generate_random_locations(count, feet, days):
    rng = random.Random(count)
    return [
        (
            rng.choice("AB"),
            rng.randrange(days),
            (rng.randint(1, feet), rng.randint(1, feet)),
        )
        for _ in range(count)
    ]


def create_reports_df(spark, locations):
    reports = [
        report(START + timedelta(day), point, id=report_id, primary_type=category)
        for report_id, (category, day, point) in enumerate(locations)
    ]
    return make_df(spark, reports)


def find_connected_components(nodes, is_linked) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in combinations(nodes, 2):
        if components[a] is not components[b] and is_linked(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(params=[2, boxes.MAX_SPOTS], ids=["split boxes", "whole boxes"])
def any_boxes(request, spark, monkeypatch):
    """Run with split and unsplit boxes, disabling coalescing so graph contraction spans several tasks."""
    monkeypatch.setattr(boxes, "MAX_SPOTS", request.param)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("crowd", [2, 10**6], ids=["parts and boxes", "whole tiles"])
def test_counts_pairs_across_tile_batch_and_block_boundaries(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_repeats, "_CROWD", crowd)
    monkeypatch.setattr(near_repeats, "_SMALLEST_PART", crowd)
    monkeypatch.setattr(near_repeats, "_LARGEST_PART", 30)
    monkeypatch.setattr(near_repeats, "_SPOTS_PER_BUNDLE", 300)
    monkeypatch.setattr(near_repeats, "_PAIRS_PER_BLOCK", 7)
    locations = generate_random_locations(700, feet=90, days=9)
    locations += locations[:50] * 2 + generate_random_locations(300, feet=9, days=4)
    expected = Counter(
        (category, math.ceil(math.dist(a, b) / 2), abs(day - other_day))
        for (category, day, a), (other_category, other_day, b) in combinations(
            locations, 2
        )
        if category == other_category
        and abs(day - other_day) <= 2
        and math.dist(a, b) <= 5
    )
    result_df = count_near_repeat_pairs(
        create_reports_df(spark, locations), radius=5, days=2, band_feet=2
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*key, pair_count) for key, pair_count in expected.items()
    )


def test_skewed_tile_is_distributed_across_all_cores(spark, monkeypatch):
    locations = [
        ("A", 0, point)
        for _, _, point in generate_random_locations(20_000, feet=700, days=1)
    ]
    original_apply = GroupedData.applyInArrow
    group_sizes = []

    def record_group_sizes(grouped_data, *args):
        group_sizes.extend(row["count"] for row in grouped_data.count().collect())
        return original_apply(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_group_sizes)
    assert (
        count_near_repeat_pairs(create_reports_df(spark, locations))
        .agg(F.sum("pairs"))
        .first()[0]
        == 199_990_000
    )
    assert max(group_sizes) < sum(group_sizes) / spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("cases", [2, 500])
def test_suspected_duplicates_on_high_volume_block_match_brute_force(spark, cases):
    rng = random.Random(cases)
    filings = sorted(
        {(rng.randint(-150, 150), f"{rng.randrange(cases)}") for _ in range(700)}
    )
    filings = [(second, "0" if 20 < second < 80 else case) for second, case in filings]
    expected = set()
    for second, case in filings:
        earlier_filings = [
            (ts, c) for ts, c in filings if (second - 30, "") < (ts, c) < (second, case)
        ]
        if candidates := [filing for filing in earlier_filings if filing[1] != case]:
            ts, first_case = min(candidates)
            expected.add(
                (case, START + timedelta(seconds=second), first_case, second - ts)
            )
    reports = [
        report(START + timedelta(seconds=second), case_number=case, block="A", iucr="1")
        for second, case in filings
    ]
    result_df = find_suspected_duplicates(make_df(spark, reports), within_seconds=30)
    assert collect_sorted_rows(result_df.drop("block", "iucr")) == sorted(expected)


def test_series_match_connected_components_of_nearby_reports(spark, any_boxes):
    locations = generate_random_locations(
        800, feet=120, days=20
    ) + generate_random_locations(150, feet=24, days=60)

    def is_linked(a, b):
        (category, day, point), (other_category, other_day, other_point) = (
            locations[a],
            locations[b],
        )
        in_time_window = abs(day - other_day) <= 2
        return (
            category == other_category
            and in_time_window
            and math.dist(point, other_point) <= 10
        )

    series = find_connected_components(range(len(locations)), is_linked)
    sizes = Counter(series.values())
    result_df = link_series(
        create_reports_df(spark, locations), ["A", "B"], radius=10, days=2
    )
    assert collect_sorted_rows(result_df) == [
        (report_id, series_id, sizes[series_id])
        for report_id, series_id in series.items()
    ]


@pytest.mark.parametrize("many_points", [0, 10**6], ids=["three passes", "two passes"])
def test_density_clusters_match_reference_dbscan(
    spark, monkeypatch, many_points, any_boxes
):
    monkeypatch.setattr(density, "_MANY_POINTS", many_points)
    locations = generate_random_locations(
        700, feet=200, days=1
    ) + generate_random_locations(200, feet=20, days=1)
    counts = Counter(point for _, _, point in locations)

    def is_neighbour(a, b):
        return math.dist(a, b) <= 10

    core_points = [
        a
        for a in counts
        if sum(count for b, count in counts.items() if is_neighbour(a, b)) >= 8
    ]
    clusters = find_connected_components(core_points, is_neighbour)
    expected = []
    for point, count in counts.items():
        nearest_core = min(
            core_points, key=lambda other: (math.dist(point, other), other)
        )
        role = (
            "core"
            if point == nearest_core
            else "border" if is_neighbour(point, nearest_core) else "noise"
        )
        cluster = (None, None) if role == "noise" else clusters[nearest_core]
        expected.append((*point, count, role, *cluster))
    result_df = cluster_points(
        point_counts(create_reports_df(spark, locations)), radius=10, min_rows=8
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected)


def test_patrol_post_selection_is_independent_of_shortlist_size(spark):
    points_df = point_counts(read_incidents(spark, get_dataset_dir("sf0.001")))
    facilities_df = read_dataset(spark, get_dataset_dir("sf0.001"), "facilities")
    small_shortlist_df, large_shortlist_df = (
        select_patrol_posts(points_df, facilities_df, 8, shortlist=size)
        for size in (3, 200)
    )
    assert collect_sorted_rows(small_shortlist_df) == collect_sorted_rows(
        large_shortlist_df
    )


def test_score_equal_to_threshold_is_not_a_spike(spark):
    def make_district_reports(district, last_count):
        counts = [0, 4] * 14 + [last_count]
        days = [
            START + timedelta(day)
            for day, count in enumerate(counts)
            for _ in range(count)
        ]
        return [report(day, district=district) for day in days]

    alerts_df = detect_spikes(
        make_df(spark, make_district_reports("1", 8) + make_district_reports("2", 9)),
        START.date(),
    )
    assert collect_sorted_rows(alerts_df) == [(2, date(2020, 1, 29), 9, 2.0, 2.0, 3.5)]


def test_change_point_tie_resolves_to_earliest(spark):
    reports = [report(datetime(2002, month, 1)) for month in range(1, 13)]
    change_points_df = detect_change_points(
        make_df(spark, reports), years=range(2001, 2004)
    )
    assert collect_sorted_rows(change_points_df) == [(None, date(2002, 1, 1), 0.0, 0.5)]


def test_leap_day_maps_to_february_28_of_prior_year():
    periods = get_comparison_periods(date(2020, 2, 29))
    assert periods["prior_year_to_date"] == (date(2019, 1, 1), date(2019, 2, 28))


def test_suppressed_counts_cannot_be_inferred_from_released_counts(spark):
    categories_by_area = {
        "1": "A" + "B" * 5 + "C" * 6,
        "2": "ABCDE" + "F" * 5,
        "3": "ABCD",
        None: [None] * 5,
    }
    reports = [
        report(START, community_area=area, primary_type=category)
        for area, categories in categories_by_area.items()
        for category in categories
    ]
    assert collect_sorted_rows(
        pool_small_counts(make_df(spark, reports)).drop("calendar_year")
    ) == [
        (None, UNKNOWN, 5),
        (1, "C", 6),
        (1, POOLED, 6),
        (2, "F", 5),
        (2, POOLED, 5),
        (3, POOLED, None),
    ]
    assert (
        public_release_counts(spark, get_dataset_dir("sf0.01"))
        .filter("count < 5")
        .isEmpty()
    )


def test_arrest_curves_censor_deleted_reports(spark):
    events = [
        *((report_id, "insert", 0, "false") for report_id in range(4)),
        (0, "update", 1, "true"),
        (1, "delete", 2, None),
        (1, "update", 3, "true"),
        (2, "update", 5, "true"),
    ]
    messages = [
        message(
            update_id,
            kind,
            START + timedelta(day),
            id=report_id,
            arrest=arrest,
            primary_type="A",
        )
        for update_id, (report_id, kind, day, arrest) in enumerate(events)
    ]
    curves_df = arrest_curves(make_df(spark, messages, "incident_updates"))
    assert_same_rows(
        curves_df, [("A", 1, 4, 1, 1 / 4), ("A", 5, 2, 1, 1 - 3 / 4 * 1 / 2)]
    )
