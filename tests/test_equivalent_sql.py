"""Compare each query with its SQL equivalent, where one exists, on typical and edge-case data."""

import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from blotter.equivalent_sql import equivalent_sql
from blotter.queries import QUERIES
from tests.awkward import write_edge_case_dataset
from tests.support import assert_matches_sql, get_dataset_dir, get_physical_plan

STATEMENTS = equivalent_sql()

# Generated datasets with extra nulls, duplicate rows and duplicate keys, used when available.
OPTIONAL_DATASETS = [name for name in ["odd"] if os.path.isdir(get_dataset_dir(name))]

FAILING_ON_INVALID_TIMES = {
    "clustered_write",
    "count_by_day",
    "curate_incidents",
    "datetime_to_date",
    "derive_date_columns",
    "month_partitioned_write",
    "month_trunc",
    "overwrite_sink",
    "parse_datetime",
}


@pytest.fixture(scope="module")
def with_invalid_times(tmp_path_factory):
    return write_edge_case_dataset(
        tmp_path_factory.mktemp("invalid"), invalid_times=True
    )


@pytest.fixture(scope="module")
def with_valid_times(tmp_path_factory):
    return write_edge_case_dataset(
        tmp_path_factory.mktemp("valid"), invalid_times=False
    )


def with_sound_plan(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )
    return df


@pytest.fixture(scope="module")
def checked_steps(spark):
    """Also validate the physical plan of every DataFrame that a query checkpoints or writes."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            lambda df: original_checkpoint(with_sound_plan(df)),
        )
        patch.setattr(
            dataframe_cls,
            "write",
            property(lambda df: original_write(with_sound_plan(df))),
        )
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, checked_steps, with_invalid_times, with_valid_times):
    """Run the selected comparisons concurrently, as small queries spend most of their time waiting."""

    def compare_with_sql(query_name, dataset):
        edge_case_dir = (
            with_valid_times
            if query_name in FAILING_ON_INVALID_TIMES
            else with_invalid_times
        )
        data_dir = edge_case_dir if dataset == "awkward" else get_dataset_dir(dataset)
        result_df = with_sound_plan(QUERIES[query_name](spark.newSession(), data_dir))
        assert_matches_sql(result_df, STATEMENTS[query_name], data_dir)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sf0.001", "awkward", *OPTIONAL_DATASETS])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_equivalent_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", sorted(FAILING_ON_INVALID_TIMES))
def test_strict_queries_fail_on_invalid_timestamp(spark, name, with_invalid_times):
    with pytest.raises(Exception, match="invalid time"):
        QUERIES[name](spark, with_invalid_times).collect()
