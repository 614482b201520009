"""Time series analysis of incident counts: seasonality, level shifts, spikes, trends and drift."""

from blotter.plans.trends.areas import (
    beat_trend_tests,
    category_mix_drift,
    daily_spike_alerts,
)
from blotter.plans.trends.seasons import category_level_shifts, seasonal_decomposition

__all__ = [
    "beat_trend_tests",
    "category_level_shifts",
    "category_mix_drift",
    "daily_spike_alerts",
    "seasonal_decomposition",
]
