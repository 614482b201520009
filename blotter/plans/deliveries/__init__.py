"""Malformed, duplicate and partial deliveries: audit, quarantine, backfill, diff, compaction."""

from blotter.plans.deliveries.audit import landing_file_audit
from blotter.plans.deliveries.backfill import backfill_resent_years
from blotter.plans.deliveries.compaction import compact_curated_table
from blotter.plans.deliveries.diff import export_diff
from blotter.plans.deliveries.gate import gated_refresh
from blotter.plans.deliveries.quarantine import load_with_quarantine

__all__ = [
    "backfill_resent_years",
    "compact_curated_table",
    "export_diff",
    "gated_refresh",
    "landing_file_audit",
    "load_with_quarantine",
]
