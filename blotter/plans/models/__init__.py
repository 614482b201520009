"""Fitted models: classifiers, forecasts, block profiles and contagion."""

from blotter.plans.models.classifiers import (
    arrest_prediction,
    category_prediction,
    ward_imputation,
)
from blotter.plans.models.contagion import (
    contagion_by_category,
    self_exciting_risk_model,
)
from blotter.plans.models.forecasts import cell_risk_forecast, daily_count_forecast
from blotter.plans.models.profiles import block_profile_clusters

__all__ = [
    "arrest_prediction",
    "block_profile_clusters",
    "category_prediction",
    "cell_risk_forecast",
    "contagion_by_category",
    "daily_count_forecast",
    "self_exciting_risk_model",
    "ward_imputation",
]
