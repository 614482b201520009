"""Proximity analysis of reports around stations, schools, parks and other facilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.bounded import collect_at_most
from blotter.operators.fields import point_counts, select_typed_fields
from blotter.operators.offenses import with_offense_attributes
from blotter.operators.proximity import Site, with_nearest_site, within_reach_of_sites
from blotter.sources.datasets import read_dataset, read_incidents

_MAX_STATIONS = 1_000_000
_NIGHT_BEGINS, _NIGHT_ENDS = 22, 6


def get_geocoded_facilities(facilities: DataFrame) -> DataFrame:
    """Return the facilities that have coordinates, renaming those to ``site_x`` and ``site_y``."""
    return facilities.dropna(subset=["x", "y"]).withColumnsRenamed(
        {"x": "site_x", "y": "site_y"}
    )


def collect_station_sites(facilities: DataFrame) -> list[Site]:
    """Collect the geocoded police stations to the driver."""
    stations = _get_stations(facilities).select("facility_id", "site_x", "site_y")
    return [Site(*row) for row in collect_at_most(stations, _MAX_STATIONS, "stations")]


def compute_station_catchments(
    incidents: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Assign reports to their nearest station and aggregate counts and distances per station."""
    distance_feet = F.sqrt("squared_distance")
    count = F.col("count")
    catchments = (
        with_nearest_site(point_counts(incidents), collect_station_sites(facilities))
        .groupBy(F.col("site_id").alias("facility_id"))
        .agg(
            F.sum(count).alias("count"),
            (F.sum(distance_feet * count) / F.sum(count)).alias("mean_feet"),
            F.max(distance_feet).alias("max_feet"),
        )
    )
    stations = _get_stations(facilities).select("facility_id")
    return stations.join(catchments, "facility_id", "left").fillna(0, ["count"])


def count_incidents_near_facilities(
    incidents: DataFrame,
    facilities: DataFrame,
    offense_codes: DataFrame,
    radius: int = 1000,
) -> DataFrame:
    """Count total, violent and night-time reports within ``radius`` feet of each facility."""
    is_night = ~F.hour("occurred_at").between(_NIGHT_ENDS, _NIGHT_BEGINS - 1)
    rows = select_typed_fields(incidents, ["x", "y"], ["iucr", "occurred_at"])
    points = (
        with_offense_attributes(rows, offense_codes)
        .groupBy("x", "y")
        .agg(
            F.count("*").alias("count"),
            F.count_if("is_violent").alias("violent"),
            F.count_if(is_night).alias("at_night"),
        )
    )
    sites = get_geocoded_facilities(facilities)
    metric_columns = ["count", "violent", "at_night"]
    totals = (
        within_reach_of_sites(
            points, sites.select("facility_id", "site_x", "site_y"), radius
        )
        .groupBy("facility_id")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    all_sites = sites.select("facility_id", "facility_kind")
    return all_sites.join(totals, "facility_id", "left").fillna(0, metric_columns)


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report count and mean and max distance for each police station's catchment."""
    return compute_station_catchments(
        read_incidents(spark, data_dir), read_dataset(spark, data_dir, "facilities")
    )


def incidents_near_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents within 1,000 feet of each school, park, stop, tavern and station."""
    tables = ("incidents", "facilities", "offense_codes")
    return count_incidents_near_facilities(
        *(read_dataset(spark, data_dir, name) for name in tables)
    )


def _get_stations(facilities: DataFrame) -> DataFrame:
    return get_geocoded_facilities(facilities).filter(
        F.col("facility_kind") == "station"
    )
