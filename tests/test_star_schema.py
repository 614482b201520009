"""Test the star schema against its source rows."""

from datetime import datetime

from blotter.equivalent_sql import with_shared_views
from blotter.plans.dashboards.star import DIMENSIONS, StarSchema, incident_star_schema
from tests.awkward import write_edge_case_dataset
from tests.support import assert_matches_sql, make_df, report, collect_sorted_rows

LOADED_ROWS_SQL = """
SELECT load_no, id, case_number, is_arrest AS arrest, is_domestic AS domestic, new_date,
    offense_code AS iucr, category AS primary_type, street_block AS block, beat_no AS beat,
    district_no AS district, ward_no AS ward, area_no AS community_area
FROM (
    SELECT 1 AS load_no, * FROM typed_incidents
    UNION ALL BY NAME
    SELECT 2 AS load_no, * FROM typed_updates WHERE change_kind = 'insert'
)
"""


def test_facts_match_source_and_surrogate_keys_map_one_to_one_to_attributes(
    spark, tmp_path
):
    data_dir = write_edge_case_dataset(tmp_path, invalid_times=True)
    facts_df = incident_star_schema(spark, data_dir)
    key_columns = [f"{name}_key" for name in DIMENSIONS]
    assert_matches_sql(
        facts_df.drop(*key_columns), with_shared_views(LOADED_ROWS_SQL), data_dir
    )
    for key_column, attributes in zip(key_columns, DIMENSIONS.values()):
        dimension_rows = set(
            collect_sorted_rows(facts_df.select(key_column, *attributes))
        )
        assert len(dimension_rows) == len({row[0] for row in dimension_rows} - {None})
        assert len(dimension_rows) == len({row[1:] for row in dimension_rows})


def test_surrogate_keys_are_stable_across_incremental_and_repeated_loads(
    spark, namespace
):
    star = StarSchema(namespace)
    first_df = make_df(
        spark, [report(datetime(2020, 5, 5), id=1, block="m"), report(id=2)]
    )
    second_df = make_df(
        spark, [report(datetime(2019, 1, 1), id=3, block="a"), report(id=4)]
    )
    star.load(first_df, 1)
    initial_rows = collect_sorted_rows(star.read(spark))
    star.load(second_df, 2)
    all_rows = collect_sorted_rows(star.read(spark))
    assert all_rows[:2] == initial_rows and all_rows[3][2:] == all_rows[1][2:]
    star.load(first_df, 1)
    assert collect_sorted_rows(star.read(spark)) == all_rows
