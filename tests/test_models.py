"""Evaluate models against holdout data, simple baselines and synthetic data with known patterns."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter.operators.fields import field
from blotter.plans import models
from blotter.plans.maps.terrain import facility_risk_terrain
from blotter.plans.models.classifiers import (
    predict_arrests,
    predict_categories,
    predict_wards,
)
from blotter.plans.models.contagion import fit_contagion
from blotter.plans.models.forecasts import forecast_cells, forecast_days
from blotter.plans.models.profiles import cluster_blocks
from blotter.plans.patterns.emerging import (
    ScanSettings,
    sample_without_replacement,
    detect_emerging_clusters,
    space_time_scan,
)
from blotter.sources.datasets import read_incidents
from tests.support import (
    assert_same_rows,
    get_dataset_dir,
    make_df,
    report,
    collect_sorted_rows,
    load_typed_incidents,
    write_dataset,
)

BEFORE = datetime(2019, 6, 1)
AFTER = datetime(2021, 6, 1)


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / num_negatives


def generate_uniform_reports(rng, count, days=700, feet=20_000, **overrides):
    """Generate reports uniformly distributed over a square and a date range ending 2022-12-31."""
    return [
        report(
            datetime(2022, 12, 31) - timedelta(rng.randrange(days)),
            (rng.randint(1, feet), rng.randint(1, feet)),
            **overrides,
        )
        for _ in range(count)
    ]


def test_arrest_prediction_performs_as_well_as_category_rate_baseline(spark):
    labeled = load_typed_incidents(get_dataset_dir("sf0.01")).dropna(
        subset=["is_arrest", "occurred_at"]
    )
    labeled = labeled.astype({"is_arrest": bool})
    training = labeled[labeled.calendar_year < 2020]
    holdout = labeled[labeled.calendar_year >= 2020]
    overall_rate = training.is_arrest.mean()
    baseline = holdout.category.map(
        training.groupby("category").is_arrest.mean()
    ).fillna(overall_rate)

    scored = to_pandas(models.arrest_prediction(spark, get_dataset_dir("sf0.01")))
    assert scored.probability.between(0, 1).all()
    scored = scored.dropna(subset="arrest").astype({"arrest": bool})
    assert len(scored) == len(holdout)
    model_auc = area_under_curve(scored.probability, scored.arrest)
    assert model_auc >= area_under_curve(baseline, holdout.is_arrest) - 0.02
    brier_score = ((scored.probability - scored.arrest) ** 2).mean()
    assert brier_score < ((baseline - holdout.is_arrest) ** 2).mean()


def test_category_prediction_beats_majority_class_baseline(spark):
    scored = to_pandas(models.category_prediction(spark, get_dataset_dir("sf0.01")))
    assert scored.predicted_type.notna().all()
    scored = scored.dropna(subset="actual_type")
    baseline_accuracy = scored.actual_type.value_counts(normalize=True).max()
    assert (
        scored.predicted_type == scored.actual_type
    ).mean() > baseline_accuracy + 0.1


def test_ward_imputation_recovers_holdout_wards(spark):
    scored = to_pandas(models.ward_imputation(spark, get_dataset_dir("sf0.01")))
    assert scored.groupby(["x", "y"]).predicted_ward.nunique().eq(1).all()
    holdout = scored.dropna(subset="ward")
    assert len(holdout) > 500 and (holdout.ward == holdout.predicted_ward).mean() > 0.95


@pytest.mark.parametrize("flags", [[], ["true"], ["true", "false"]])
def test_reports_with_null_or_unseen_values_are_scored(spark, flags):
    training = [report(BEFORE, arrest=flag, primary_type="A") for flag in flags]
    unseen = [
        report(AFTER),
        report(AFTER, primary_type="NEW", location_description="?", beat="9"),
    ]
    reports_df = make_df(spark, training + unseen)
    probabilities = [
        row.probability for row in predict_arrests(reports_df, 2020).collect()
    ]
    assert len(probabilities) == 2 and all(
        0 < probability < 1 for probability in probabilities
    )
    predicted_types = [
        row.predicted_type for row in predict_categories(reports_df, 2020).collect()
    ]
    assert predicted_types == ["A" if flags else None] * 2


def test_predict_wards_excludes_holdout_year_from_training_and_scores_distant_points(
    spark,
):
    reports = [
        *[report(point=(100, 100), ward="1")] * 2,
        report(point=(100, 100), ward="3"),
        *[report(point=(100, 100), id=1, ward="2", incident_year=2022)] * 3,
        report(point=(900_000, 1), id=2),
    ]
    predictions_df = predict_wards(make_df(spark, reports), 2022).select(
        "id", "predicted_ward"
    )
    assert collect_sorted_rows(predictions_df) == [(1, 1)] * 3 + [(2, 1)]


def test_daily_forecasts_beat_seasonal_naive_baseline(spark):
    counts = (
        load_typed_incidents(get_dataset_dir("sf0.1"))
        .groupby(["district_no", "new_date"])
        .size()
        .to_dict()
    )
    forecasts = to_pandas(models.daily_count_forecast(spark, get_dataset_dir("sf0.1")))
    keys = list(zip(forecasts.district, forecasts.new_date))
    baseline = [
        counts.get((district, day - timedelta(364)), 0) for district, day in keys
    ]
    assert list(forecasts.actual) == [counts.get(key, 0) for key in keys]
    assert ((forecasts.forecast - forecasts.actual) ** 2).sum() < 0.6 * (
        (baseline - forecasts.actual) ** 2
    ).sum()
    assert forecasts.forecast.sum() == pytest.approx(forecasts.actual.sum(), rel=0.1)


def test_cell_forecasts_beat_previous_month_baseline(spark):
    cells = to_pandas(
        models.cell_risk_forecast(spark, get_dataset_dir("sf0.1"))
    ).sort_values("month")
    assert cells.groupby(["cell_x", "cell_y"]).size().eq(12).all()
    assert cells.forecast.sum() == pytest.approx(cells.actual.sum(), rel=0.1)
    cells = cells.assign(
        naive=cells.groupby(["cell_x", "cell_y"]).actual.shift()
    ).dropna()
    squared_errors = (cells[["forecast", "naive"]].sub(cells.actual, axis=0) ** 2).sum()
    assert squared_errors.forecast < 0.8 * squared_errors.naive


def test_forecasts_do_not_leak_future_data(spark):
    incidents_df = read_incidents(spark, get_dataset_dir("sf0.001"))

    def filter_before(cutoff_date):
        return incidents_df.where(field("new_date") < F.lit(cutoff_date))

    assert_same_rows(
        forecast_days(incidents_df, 2022).drop("actual"),
        forecast_days(filter_before(date(2022, 1, 1)), 2022).drop("actual"),
    )
    up_to_may = F.col("month") <= F.lit(date(2022, 5, 1))
    assert_same_rows(
        forecast_cells(incidents_df, 2022).where(up_to_may).drop("actual"),
        forecast_cells(filter_before(date(2022, 5, 1)), 2022)
        .where(up_to_may)
        .drop("actual"),
    )


@pytest.mark.parametrize("day", [(2021, 12, 31), (2015, 1, 1), (1700, 1, 1)])
def test_forecasts_from_a_single_report_are_finite(spark, day):
    reports_df = make_df(spark, [report(datetime(*day), (5, 5), district="1")])
    for forecast_fn, expected_count in ((forecast_days, 365), (forecast_cells, 12)):
        forecasts = to_pandas(forecast_fn(reports_df, 2022)).forecast
        assert len(forecasts) == expected_count and forecasts.between(0, 2).all()


def test_blocks_are_assigned_to_nearest_centroid(spark):
    reports = load_typed_incidents(get_dataset_dir("sf0.01"))
    counts = pd.crosstab(reports.street_block, reports.category)
    counts = counts[counts.sum(axis=1) >= 3]
    blocks = to_pandas(
        models.block_profile_clusters(spark, get_dataset_dir("sf0.01"))
    ).set_index("block")
    assert blocks["count"].to_dict() == counts.sum(axis=1).to_dict()

    shares = counts.div(counts.sum(axis=1), axis=0).loc[blocks.index]
    centroids = shares.groupby(blocks.cluster).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        blocks.distance, distances[np.arange(len(blocks)), blocks.cluster]
    )
    assert np.allclose(blocks.distance, distances.min(axis=1))


@pytest.mark.parametrize("profiles", [0, 1, 2, 4])
def test_cluster_count_matches_distinct_profile_count(spark, profiles):
    category_mixes = ["A" * 3, "B" * 3, "A" * 200 + "B", "A" * 201 + "B"][:profiles]
    reports = [
        report(block=f"{block_id}", primary_type=category)
        for block_id, categories in enumerate(category_mixes + category_mixes[:2] * 20)
        for category in categories
    ]
    blocks = cluster_blocks(make_df(spark, reports)).collect()
    assert {block.cluster for block in blocks} == set(range(profiles))


def test_scan_detects_outbreak_but_not_persistent_hotspot(spark):
    rng = random.Random(5)
    background = generate_uniform_reports(rng, 4000) + generate_uniform_reports(
        rng, 2000, feet=900
    )
    outbreak = [
        report(datetime(2022, 12, 20 + day % 12), (15_500, 9_500)) for day in range(15)
    ]
    settings = ScanSettings(replicas=49, significance=1, clusters=3)
    top_cluster, *other_clusters = detect_emerging_clusters(
        make_df(spark, background + outbreak), None, settings
    ).collect()
    assert (top_cluster.x, top_cluster.y, top_cluster.first_day) == (
        15_500,
        9_500,
        date(2022, 12, 18),
    )
    assert top_cluster.observed >= 15 and top_cluster.p_value == 1 / 50
    assert len(other_clusters) == 2 and all(
        cluster.p_value > 0.05 for cluster in other_clusters
    )


def test_scan_detects_small_outbreak_after_long_data_gap(spark, tmp_path):
    outbreak = [report(datetime(2023, 6, 30), (15_500, 9_500))] * 40
    data_dir = write_dataset(
        tmp_path, incidents=generate_uniform_reports(random.Random(5), 5000) + outbreak
    )
    (cluster,) = space_time_scan(spark, data_dir).collect()
    assert (cluster.x, cluster.y, cluster.observed) == (15_500, 9_500, 40)
    assert cluster.last_day == date(2023, 6, 30) and cluster.p_value == 0.01


def test_scan_returns_all_significant_clusters(spark):
    locations = [(8000 * x + 500, 8000 * y + 500) for x in range(5) for y in range(5)]
    outbreaks = [
        report(datetime(2022, 12, 30), location) for location in locations
    ] * 12
    reports_df = make_df(
        spark, generate_uniform_reports(random.Random(5), 9000, feet=40_000) + outbreaks
    )
    clusters_df = detect_emerging_clusters(reports_df, None, ScanSettings(replicas=19))
    assert collect_sorted_rows(clusters_df.select("x", "y")) == locations


@pytest.mark.parametrize("scale", [1, 10**10])
def test_sampling_respects_marginal_totals_and_matches_hypergeometric_moments(scale):
    rng = np.random.default_rng(0)
    population_counts = np.array([30, 0, 50, 20]) * scale
    samples = np.array(
        [
            sample_without_replacement(rng, population_counts, 80 * scale)
            for _ in range(2000)
        ]
    )
    assert (samples.sum(axis=1) == 80 * scale).all() and (
        (0 <= samples) & (samples <= population_counts)
    ).all()
    assert samples[:, 0].mean() == pytest.approx(24 * scale, rel=0.01)
    assert samples[:, 0].var() == pytest.approx(80 * scale * 0.3 * 0.7 * 0.2, rel=0.1)


def test_risk_model_uses_all_valid_reports_and_matches_recent_daily_count(spark):
    valid_reports = load_typed_incidents(get_dataset_dir("sf0.01")).dropna(
        subset=["category", "new_date", "x"]
    )
    risks = to_pandas(models.self_exciting_risk_model(spark, get_dataset_dir("sf0.01")))
    assert risks["count"].sum() == len(valid_reports) and risks.converged.all()
    predicted_count = (
        risks.next_day_background_rate + risks.next_day_triggered_rate
    ).sum()
    assert predicted_count == pytest.approx(
        (valid_reports.month == valid_reports.month.max()).sum() / 31, rel=0.1
    )


def test_source_shares_sum_to_one_for_temporally_isolated_category(spark, tmp_path):
    isolated_reports = [report(datetime(2030, 1, 1), (5, 5), primary_type="LATE")]
    reports = (
        generate_uniform_reports(random.Random(1), 300, primary_type="USUAL")
        + isolated_reports
    )
    shares = to_pandas(
        models.contagion_by_category(spark, write_dataset(tmp_path, incidents=reports))
    )
    totals = shares.groupby("primary_type").share.sum().to_dict()
    assert totals == pytest.approx({"LATE": 1, "USUAL": 1}) and shares.converged.all()


def test_unfitted_model_next_day_rates_match_hand_computed_values(spark):
    reports = [
        report(BEFORE, (750, 750), primary_type="A"),
        report(BEFORE, (5000, 5000), primary_type="B"),
        report(AFTER, (750, 750), primary_type="A"),
    ]
    model = fit_contagion(make_df(spark, reports), last_day=BEFORE.date(), max_steps=0)
    # The initial weights are 20/66 for each background source and 1/66 for each trigger.
    neighborhood = [
        (x, y, 20 / 66 / 8, 1 / 66 / 24, False) for x in range(3) for y in range(3)
    ]
    expected = [(1, 1, 30 / 66, 1 / 66 / 3, False), (10, 10, 10 / 66, 0.0, False)]
    risks_df = model.cell_risks().where("primary_type = 'A'")
    actual_df = risks_df.select("cell_x", "cell_y", *risks_df.columns[-3:])
    assert_same_rows(actual_df, expected + neighborhood[:4] + neighborhood[5:])


def test_contagion_is_detected_only_where_injected(spark):
    rng = random.Random(9)
    control_reports = generate_uniform_reports(rng, 3000, primary_type="CALM")
    control_reports += generate_uniform_reports(
        rng, 600, feet=1500, primary_type="CALM"
    )
    background_reports = generate_uniform_reports(rng, 3000, primary_type="CATCHING")
    triggered_reports = [
        report(
            datetime.strptime(parent["date_text"][:10], "%m/%d/%Y")
            + timedelta(rng.randint(1, 3)),
            (parent["x_coordinate"], parent["y_coordinate"]),
            primary_type="CATCHING",
        )
        for parent in background_reports[:1000]
    ]
    model = fit_contagion(
        make_df(spark, control_reports + background_reports + triggered_reports)
    )
    shares = to_pandas(model.source_shares()).query("is_trigger")
    assert shares.query("primary_type == 'CALM'").share.sum() < 0.05
    contagious_shares = (
        shares.query("primary_type == 'CATCHING'").set_index("source").share
    )
    assert contagious_shares["here_1_to_3_days"] == pytest.approx(0.25, abs=0.02)

    risks = to_pandas(model.cell_risks()).groupby("primary_type").sum()
    assert risks["count"].to_dict() == {"CALM": 3600, "CATCHING": 4000}
    assert np.allclose(risks.background_count + risks.triggered_count, risks["count"])
    assert risks.triggered_count["CATCHING"] == pytest.approx(1000, rel=0.1)


def test_risk_terrain_maximizes_penalized_likelihood_over_full_grid(spark):
    data_dir = get_dataset_dir("sf0.01")
    beats, facilities, offense_codes = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("beats", "facilities", "offense_codes")
    )
    vertex_cells = pd.DataFrame(list(beats.boundary.explode())) // 500
    grid = pd.MultiIndex.from_product(
        [range(axis.min(), axis.max() + 1) for _, axis in vertex_cells.items()]
    )
    x, y = np.array(list(grid)).T * 500 + 250
    exposed = pd.DataFrame(False, grid, sorted(set(facilities.facility_kind)))
    for facility in facilities.dropna(subset=["x", "y"]).itertuples():
        exposed[facility.facility_kind] |= (x - facility.x) ** 2 + (
            y - facility.y
        ) ** 2 <= 1000**2
    reports = load_typed_incidents(data_dir).merge(
        offense_codes, left_on="offense_code", right_on="iucr"
    )

    fitted = to_pandas(facility_risk_terrain(spark, data_dir)).sort_values(
        "facility_kind"
    )
    assert set(fitted.offense_group) == set(reports.offense_group)
    for group, group_fit in fitted.groupby("offense_group"):
        cells = (
            reports[reports.offense_group == group][["x", "y"]].dropna().astype(int)
            // 500
        )
        counts = cells.value_counts().reindex(grid, fill_value=0).to_numpy()
        coefficients = np.log(group_fit.rate_ratio.to_numpy())
        means = np.exp(exposed.to_numpy() @ coefficients)
        means *= counts.sum() / means.sum()
        assert list(group_fit.exposed_cells) == list(exposed.sum())
        assert list(group_fit.exposed_rows) == list(counts @ exposed.to_numpy())
        assert np.allclose(
            (counts - means) @ exposed.to_numpy(), coefficients, atol=1e-7
        )
