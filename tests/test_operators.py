"""Test shared operators against brute-force results, including code paths for large inputs."""

import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from blotter.operators import bounded
from blotter.operators.bounded import (
    TooManyRowsError,
    collect_at_most,
    materialize_for_join,
    create_literal_df,
)
from blotter.operators.boxes import clique_cell_size
from blotter.operators.components import connected_components
from blotter.operators.fields import select_typed_fields
from blotter.operators.polygons import with_enclosing_polygon
from blotter.operators.proximity import (
    MAX_INLINE_SITES,
    Site,
    search_nearest_site,
    join_candidate_sites,
    with_nearest_site,
    within_reach,
    within_reach_of_sites,
)
from blotter.operators.quantiles import nearest_rank, order_statistics
from blotter.operators.sequences import (
    collapse_runs,
    with_next_marked_time,
    with_previous_time,
)
from blotter.operators.series import fill_gaps, collect_daily_totals
from blotter.session import session_settings
from blotter.sources.datasets import read_incidents
from blotter.storage import materialize
from tests.support import get_dataset_dir, get_physical_plan, collect_sorted_rows


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def timelines(dice):
    """Return (timestamp, state) events per key, with distinct timestamps and varying density."""
    start = datetime(2021, 3, 1)
    return {
        key: [
            (start + timedelta(hours=hour), dice.random() < 0.25)
            for hour in sorted(dice.sample(range(24 * 40), size))
        ]
        for key, size in enumerate([1, 2, 30, 90, 500])
    }


def create_events_df(spark, timelines):
    rows = [(key, *event) for key, timeline in timelines.items() for event in timeline]
    return create_literal_df(spark, rows, "key int, at timestamp_ntz, state boolean")


def generate_random_points(dice, count, max_coord):
    return sorted(
        {
            (dice.randint(-max_coord, max_coord), dice.randint(0, max_coord))
            for _ in range(count)
        }
    )


def test_with_previous_time_lags_timestamps_per_key(spark, timelines):
    expected = [
        (key, ts, prev_ts)
        for key, timeline in timelines.items()
        for prev_ts, ts in pairwise([None, *dict(timeline)])
    ]
    result = with_previous_time(create_events_df(spark, timelines), ["key"], "at")
    assert collect_sorted_rows(result.drop("state")) == collect_sorted_rows(expected)


def test_collapse_runs_across_time_buckets(spark, timelines):
    expected = []
    for key, timeline in timelines.items():
        starts = [next(run) for _, run in groupby(timeline, key=lambda event: event[1])]
        ends = [ts for ts, _ in starts[1:]] + [None]
        expected += [(key, *start, end) for start, end in zip(starts, ends)]
    result = collapse_runs(create_events_df(spark, timelines), ["key"], "at", "state")
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)


def test_with_next_marked_time_across_time_buckets(spark, timelines):
    timelines[2] += [(ts, not marked) for ts, marked in timelines[2][:5]]
    expected = [
        (
            key,
            ts,
            state,
            min((t for t, marked in timeline if marked and t >= ts), default=None),
        )
        for key, timeline in timelines.items()
        for ts, state in timeline
    ]
    result = with_next_marked_time(
        create_events_df(spark, timelines), ["key"], "at", F.col("state")
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)


def test_skewed_key_is_distributed_across_tasks(spark):
    event_time = F.expr("TIMESTAMP_NTZ '2021-01-01' + id * INTERVAL 5 MINUTES")
    skewed_df = spark.range(40_000).select(
        (F.col("id") < 0).alias("key"), event_time.alias("at"), "id"
    )
    results = with_previous_time(skewed_df, ["key"], "at"), collapse_runs(
        skewed_df, ["key"], "at", "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for result in results:
            partition_counts_df = (
                materialize(result).groupBy(F.spark_partition_id()).count()
            )
            assert max(count for _, count in partition_counts_df.collect()) < 16_000


def test_order_statistics_across_value_buckets(spark, dice):
    histogram = [
        (key, value, dice.randint(1, 9))
        for key, size in {"a": 1, "b": 400, None: 50}.items()
        for value in dice.sample(range(-300_000, 300_000), size)
    ]
    expected = []
    for key, rows in groupby(histogram, key=lambda row: row[0]):
        values = sorted(value for _, value, count in rows for _ in range(count))
        percentiles = [
            values[-(-len(values) * percent // 100) - 1] for percent in (1, 50, 100)
        ]
        expected.append((key, len(values), *percentiles))
    histogram_df = create_literal_df(
        spark, histogram, "key string, value long, count long"
    )
    ranks = {f"p{percent}": nearest_rank(percent) for percent in (1, 50, 100)}
    assert collect_sorted_rows(
        order_statistics(histogram_df, "key", "value", ranks)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("merging", ["true", "false"], ids=["few tasks", "many tasks"])
def test_connected_components_of_chains_stars_and_pairs(spark, dice, merging):
    nodes = dice.sample(range(-(2**40), 2**40), 700)
    chain = nodes[:300]
    star = nodes[300:500]
    pair_nodes = nodes[500:]
    components = [
        chain,
        star,
        list(range(200)),
        *zip(pair_nodes[::2], pair_nodes[1::2]),
    ]
    edges = [
        edge
        for component in components
        if component is not star
        for edge in pairwise(component)
    ]
    edges += [(node, max(star)) for node in star] + edges[:20]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merging}
    ):
        result = connected_components(create_literal_df(spark, edges, "a long, b long"))
    assert collect_sorted_rows(result) == sorted(
        (node, min(component)) for component in components for node in component
    )


@pytest.mark.parametrize("join", [within_reach, within_reach_of_sites])
def test_distance_joins_find_each_pair_once(spark, dice, join):
    points = generate_random_points(dice, 200, 20)
    sites = generate_random_points(dice, 40, 20)
    expected = [
        (x, y, u, v)
        for x, y in points
        for u, v in sites
        if (x - u) ** 2 + (y - v) ** 2 <= 25
    ]
    result = join(
        create_literal_df(spark, points, "x long, y long"),
        create_literal_df(spark, sites, "site_x long, site_y long"),
        5,
    )
    assert collect_sorted_rows(result.select("x", "y", "site_x", "site_y")) == expected


@pytest.mark.parametrize("number", [5, MAX_INLINE_SITES, 2 * MAX_INLINE_SITES])
def test_finds_nearest_site_regardless_of_distance_and_site_count(spark, dice, number):
    points = [*generate_random_points(dice, 100, 60), (50_000, 9)]
    sites = [
        Site(-key, *coords)
        for key, coords in enumerate(generate_random_points(dice, number, 60))
    ]
    expected = [
        (
            x,
            y,
            min(
                sites, key=lambda s: ((s.x - x) ** 2 + (s.y - y) ** 2, s.site_id)
            ).site_id,
        )
        for x, y in points
    ]
    result = with_nearest_site(
        create_literal_df(spark, points, "x long, y long"), sites
    )
    assert collect_sorted_rows(result.select("x", "y", "site_id")) == expected


@pytest.mark.parametrize(("kind", "shift"), [("long", 0), ("double", 0.1)])
def test_distant_point_search_prunes_candidates_and_keeps_ties(spark, kind, shift):
    grid = [(x, y) for x in range(-500, 500, 10) for y in range(-500, 500, 10)]
    grid_with_hole = [
        (x + shift, y + shift) for x, y in grid if x * x + y * y >= 100**2
    ]
    sites = [(-key, *coords) for key, coords in enumerate(grid_with_hole)]
    points = [(0, 0), (900_000_000, 5), (-70_000, -70_000), (15, 3_000), (201, 202)]
    input_dfs = (
        create_literal_df(spark, points, "x long, y long"),
        create_literal_df(spark, sites, f"site_id long, site_x {kind}, site_y {kind}"),
    )
    expected = [
        (
            x,
            y,
            *min(((x - a) * (x - a) + (y - b) * (y - b), key) for key, a, b in sites),
        )
        for x, y in points
    ]
    assert collect_sorted_rows(search_nearest_site(*input_dfs, radius=20)) == sorted(
        expected
    )
    candidate_counts_df = (
        join_candidate_sites(*input_dfs, side=20).groupBy("x", "y").count()
    )
    assert (
        max(count for *_, count in collect_sorted_rows(candidate_counts_df))
        < len(sites) / 20
    )


@pytest.mark.parametrize("radius", [1, 5, 500, 1000])
def test_clique_cell_size_is_maximal_for_radius(radius):
    cell_size = clique_cell_size(radius)
    assert 2 * (cell_size - 1) ** 2 <= radius**2 < 2 * cell_size**2


def test_point_in_polygon_with_concave_and_adjacent_polygons(spark):
    concave = [(0, 0), (40, 0), (40, 40), (20, 20), (0, 40)]
    adjacent = [(40, 10), (40, 30), (55, 30), (55, 10)]
    polygons_df = create_literal_df(
        spark,
        [(2, concave), (1, adjacent)],
        "label int, boundary array<struct<x: long, y: long>>",
    )

    def get_expected_label(x, y):
        if 40 <= x <= 55 and 10 <= y <= 30:
            return 1
        return 2 if 0 <= x <= 40 and 0 <= y <= 20 + abs(x - 20) else None

    points = [(x, y) for x in range(-5, 60) for y in range(-5, 45)]
    result = with_enclosing_polygon(
        create_literal_df(spark, points, "x long, y long"), polygons_df, "label"
    )
    assert collect_sorted_rows(result) == [
        (x, y, get_expected_label(x, y)) for x, y in points
    ]


def test_fills_gaps_for_every_key(spark):
    counts_df = create_literal_df(
        spark, [(None, 1, 5), ("a", 0, 1), ("a", 2, 3)], "k string, s int, n int"
    )
    expected = [
        (None, 0, 0),
        (None, 1, 5),
        (None, 2, 0),
        ("a", 0, 1),
        ("a", 1, 0),
        ("a", 2, 3),
    ]
    assert collect_sorted_rows(fill_gaps(counts_df, ["k"], "s", range(3))) == expected


def test_daily_totals_include_outlier_dates(spark):
    counts = [(-9000, 1), (100, 200), (100, 100), (150, 4), (900, 50), (40_000, 1)]
    daily_df = create_literal_df(spark, counts, "day_number int, count long")
    assert collect_daily_totals(daily_df) == {
        -9000: 1,
        100: 300,
        150: 4,
        900: 50,
        40_000: 1,
    }
    assert collect_daily_totals(daily_df.limit(0)) == {}


def test_join_side_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    right_df = spark.range(100).withColumn("texts", F.array(F.struct(F.lit("x" * 100))))
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(9).join(materialize_for_join(right_df), "id", "left")
    )
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 10_000)
    assert "Broadcast" not in get_physical_plan(
        spark.range(9).join(materialize_for_join(right_df), "id", "left")
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(TooManyRowsError, match="more than 4 numbers"):
        collect_at_most(spark.range(5), 4, "numbers")


def test_required_field_is_parsed_once_from_pruned_scan(spark):
    plan = get_physical_plan(
        select_typed_fields(
            read_incidents(spark, get_dataset_dir("sf0.001")), ["occurred_at"]
        )
    )
    assert plan.count("gettimestamp") == 1
    assert "ReadSchema: struct<date_text:string>" in plan
