"""Low-cost approximate queries with known error bounds: sketches and sampling."""

from blotter.plans.estimates.sampling import lite_table_sample
from blotter.plans.estimates.sketches import (
    approx_distinct_cases,
    approx_rolling_active_blocks,
    approx_update_lag_quantiles,
    frequent_block_offenses,
)

__all__ = [
    "approx_distinct_cases",
    "approx_rolling_active_blocks",
    "approx_update_lag_quantiles",
    "frequent_block_offenses",
    "lite_table_sample",
]
