"""Tables for the dashboard and the command reports."""

from blotter.plans.dashboards.burden import area_rates_per_resident, beat_harm_workload
from blotter.plans.dashboards.categories import (
    arrest_domestic_rates,
    category_share_by_year,
    hour_weekday_heatmap,
    monthly_year_over_year,
)
from blotter.plans.dashboards.cube import dashboard_cube
from blotter.plans.dashboards.districts import (
    daily_moving_averages,
    district_period_comparison,
    top_blocks_per_district,
)
from blotter.plans.dashboards.release import public_release_counts
from blotter.plans.dashboards.star import incident_star_schema

__all__ = [
    "area_rates_per_resident",
    "arrest_domestic_rates",
    "beat_harm_workload",
    "category_share_by_year",
    "daily_moving_averages",
    "dashboard_cube",
    "district_period_comparison",
    "hour_weekday_heatmap",
    "incident_star_schema",
    "monthly_year_over_year",
    "public_release_counts",
    "top_blocks_per_district",
]
