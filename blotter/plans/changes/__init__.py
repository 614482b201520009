"""Change feed jobs: current versions, incremental counts, history and reporting delays."""

from blotter.plans.changes.clearance import time_to_arrest
from blotter.plans.changes.current import (
    latest_incident_versions,
    merge_incident_updates,
)
from blotter.plans.changes.delays import (
    late_report_nowcast,
    reporting_delay_percentiles,
)
from blotter.plans.changes.feed import change_feed_audit
from blotter.plans.changes.ledger import incremental_count_marts
from blotter.plans.changes.revisions import (
    incident_history,
    monthly_count_restatement,
    reclassification_flows,
)

__all__ = [
    "change_feed_audit",
    "incident_history",
    "incremental_count_marts",
    "late_report_nowcast",
    "latest_incident_versions",
    "merge_incident_updates",
    "monthly_count_restatement",
    "reclassification_flows",
    "reporting_delay_percentiles",
    "time_to_arrest",
]
