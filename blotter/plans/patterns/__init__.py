"""Incident pattern analysis: repeats, series, clusters and associations."""

from blotter.plans.patterns.associations import category_association_rules
from blotter.plans.patterns.blocks import block_concentration, repeat_block_intervals
from blotter.plans.patterns.density import density_clusters
from blotter.plans.patterns.emerging import space_time_scan
from blotter.plans.patterns.linking import linked_incident_series
from blotter.plans.patterns.near_repeats import near_repeat_table

__all__ = [
    "block_concentration",
    "category_association_rules",
    "density_clusters",
    "linked_incident_series",
    "near_repeat_table",
    "repeat_block_intervals",
    "space_time_scan",
]
