"""Registry of built-in queries by name. Each takes a SparkSession and a dataset directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter import streaming
from blotter.plans import (
    changes,
    dashboards,
    deliveries,
    estimates,
    maps,
    models,
    patterns,
    quality,
    refresh,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    refresh,
    deliveries,
    changes,
    quality,
    dashboards,
    trends,
    maps,
    patterns,
    estimates,
    models,
    streaming,
)

QUERIES: dict[str, Query] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}
