"""Check that approximate results match exact results within their stated error bounds."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.operators.ranking import heavy_hitters
from blotter.plans import estimates
from blotter.plans.estimates.sampling import file_row_key, stratified_sample
from blotter.plans.estimates.sketches import estimate_cases
from blotter.sources.datasets import read_incidents
from tests.support import (
    get_dataset_dir,
    make_df,
    get_physical_plan,
    report,
    collect_sorted_rows,
    load_typed_incidents,
)

DATA = "sf0.01"


def assert_close_counts(estimated: dict, exact: dict):
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - exact[key]) <= max(0.05 * exact[key], 1) for key in exact
    )


def test_approx_distinct_cases_within_tolerance(spark):
    exact_df = (
        read_incidents(spark, get_dataset_dir(DATA))
        .groupBy("incident_year", "primary_type")
        .agg(F.count("*"), F.count_distinct("case_number"))
    )
    estimated_df = estimates.approx_distinct_cases(spark, get_dataset_dir(DATA))
    assert_close_counts(
        *(
            {row[:3]: row[3] for row in collect_sorted_rows(df)}
            for df in (estimated_df, exact_df)
        )
    )


def test_estimate_cases_counts_empty_case_number_but_not_null(spark):
    reports_df = make_df(
        spark, [report(primary_type="A", case_number=""), report(primary_type="B")]
    )
    assert collect_sorted_rows(estimate_cases(reports_df)) == [
        (None, "A", 1, 1),
        (None, "B", 1, 0),
    ]


def test_approx_rolling_active_blocks_within_tolerance(spark):
    reports = load_typed_incidents(get_dataset_dir(DATA)).dropna(
        subset=["district_no", "street_block", "month"]
    )
    reports["number"] = [month.year * 12 + month.month for month in reports.month]
    exact = {
        (district, month): group.street_block[
            group.number.between(month_index - 11, month_index)
        ].nunique()
        for district, group in reports.groupby("district_no")
        for month, month_index in set(zip(group.month, group.number))
    }
    estimated = collect_sorted_rows(
        estimates.approx_rolling_active_blocks(spark, get_dataset_dir(DATA))
    )
    assert_close_counts({row[:2]: row[2] for row in estimated}, exact)


def test_approx_update_lag_quantiles_within_rank_tolerance(spark):
    reports = load_typed_incidents(get_dataset_dir(DATA)).dropna(
        subset=["occurred_at", "updated_at"]
    )
    lags = (reports.updated_at - reports.occurred_at).dt.total_seconds()
    quantiles = collect_sorted_rows(
        estimates.approx_update_lag_quantiles(spark, get_dataset_dir(DATA))
    )
    assert len(quantiles) == 3 * reports.calendar_year.nunique()
    for year, percentile, count, lag in quantiles:
        year_lags = lags[reports.calendar_year == year]
        min_rank = (year_lags < lag).sum() + 1
        max_rank = (year_lags <= lag).sum()
        tolerance = 0.005 * count + 1
        assert count == len(year_lags) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    value = (
        F.when(F.col("id") < 101, -1).when(F.col("id") < 201, -2).otherwise(F.col("id"))
    )
    df = spark.range(10_000).select(value.alias("value"))
    assert collect_sorted_rows(heavy_hitters(df, one_in=100)) == [(-1, 101)]


def test_lite_table_sample_preserves_category_proportions(spark):
    incidents_df = read_incidents(spark, get_dataset_dir(DATA))
    sample_df = estimates.lite_table_sample(spark, get_dataset_dir(DATA))
    assert sample_df.drop("weight").exceptAll(incidents_df).isEmpty()
    category_counts = dict(incidents_df.groupBy("primary_type").count().collect())
    sample_stats = (
        sample_df.groupBy("primary_type").agg(F.count("*"), F.sum("weight")).collect()
    )
    assert len(sample_stats) == len(category_counts)
    for category, count, total_weight in sample_stats:
        assert (
            abs(count - category_counts[category] / 100)
            <= 5 * math.sqrt(category_counts[category] / 100) + 2
        )
        assert total_weight == pytest.approx(category_counts[category])


def test_sample_is_deterministic_per_seed_and_unbiased_by_position_or_duplicates(
    spark, tmp_path
):
    value = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    source_df = spark.range(30_000).select(
        F.lit("A").alias("kind"), value.alias("value")
    )
    pq.write_table(source_df.toArrow(), tmp_path / "rows.parquet")
    parquet_df = spark.read.parquet(f"{tmp_path}/rows.parquet")
    keyed_df = parquet_df.withColumn("place", file_row_key("rows.parquet"))

    def draw_sample(df, seed):
        return stratified_sample(df, "kind", F.col("place"), 0.1, seed).drop("place")

    assert ") Exchange" not in get_physical_plan(draw_sample(keyed_df, seed=1))
    sample = collect_sorted_rows(draw_sample(keyed_df, seed=1))
    assert sample == collect_sorted_rows(draw_sample(keyed_df.repartition(5), seed=1))
    assert sample != collect_sorted_rows(draw_sample(keyed_df, seed=2))
    bucket_counts = Counter(value // 15_000 for _, value, _ in sample)
    assert all(abs(bucket_counts[bucket] - 1000) < 120 for bucket in (-1, 0, 1))
