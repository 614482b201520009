"""Data quality: profiling, validation, duplicate detection, label audits and location backfills."""

from blotter.plans.quality.checks import column_profile, validation_report
from blotter.plans.quality.duplicates import case_rollup, double_filed_reports
from blotter.plans.quality.labels import category_label_variants, offense_code_audit
from blotter.plans.quality.places import (
    beat_crosswalk,
    community_area_backfill,
    coordinate_backfill,
    misplaced_points,
    recount_on_current_beats,
)
from blotter.plans.quality.timing import bulk_edit_audit, time_heaping_audit

__all__ = [
    "beat_crosswalk",
    "bulk_edit_audit",
    "case_rollup",
    "category_label_variants",
    "column_profile",
    "community_area_backfill",
    "coordinate_backfill",
    "double_filed_reports",
    "misplaced_points",
    "offense_code_audit",
    "recount_on_current_beats",
    "time_heaping_audit",
    "validation_report",
]
