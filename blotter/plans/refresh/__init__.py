"""Daily refresh pipeline: landing, loading, date parsing, curation and count mart publishing."""

from blotter.plans.refresh.curate import (
    clustered_write,
    curate_incidents,
    curated_slice_read,
    month_partitioned_write,
    typed_incident_table,
)
from blotter.plans.refresh.daily import (
    full_refresh,
    full_refresh_restart,
    refresh_over_previous_day,
)
from blotter.plans.refresh.dates import (
    add_timestamp_column,
    datetime_to_date,
    derive_date_columns,
    month_trunc,
    parse_datetime,
)
from blotter.plans.refresh.load import csv_glob_scan, truncate_load, typed_schema_load
from blotter.plans.refresh.marts import (
    count_by_category,
    count_by_day,
    overwrite_sink,
    publish_count_marts,
    staged_category_totals,
    staged_overwrite_sink,
)
from blotter.plans.refresh.retention import refresh_with_retention
from blotter.plans.refresh.shards import yearly_csv_landing
from blotter.plans.refresh.tables import (
    create_or_replace_table,
    parameterized_select,
    preview_limit,
    table_scan,
)

__all__ = [
    "add_timestamp_column",
    "clustered_write",
    "count_by_category",
    "count_by_day",
    "create_or_replace_table",
    "csv_glob_scan",
    "curate_incidents",
    "curated_slice_read",
    "datetime_to_date",
    "derive_date_columns",
    "full_refresh",
    "full_refresh_restart",
    "month_partitioned_write",
    "month_trunc",
    "overwrite_sink",
    "parameterized_select",
    "parse_datetime",
    "preview_limit",
    "publish_count_marts",
    "refresh_over_previous_day",
    "refresh_with_retention",
    "staged_category_totals",
    "staged_overwrite_sink",
    "table_scan",
    "truncate_load",
    "typed_incident_table",
    "typed_schema_load",
    "yearly_csv_landing",
]
