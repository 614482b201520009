"""Yearly offense totals normalized by population and officer headcount."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.fields import field, select_typed_fields
from blotter.operators.offenses import with_offense_attributes
from blotter.operators.series import explode_steps
from blotter.schema import EXPORT_YEARS
from blotter.sources.datasets import read_dataset, read_incidents

_PER_RESIDENTS = 100_000.0


def resident_rates(
    incidents: DataFrame,
    areas: DataFrame,
    census: DataFrame,
    offense_codes: DataFrame,
    years: range = EXPORT_YEARS,
) -> DataFrame:
    """Compute total and violent offenses per 100,000 residents for each area and year.

    Population comes from the latest census taken in or before that year.
    """
    valid_census = census.filter(F.col("residents").isNotNull()).select(
        field("community_area"), "census_year", "residents"
    )
    population = (
        explode_steps(valid_census, "calendar_year", years)
        .filter(F.col("census_year") <= F.col("calendar_year"))
        .groupBy("community_area", "calendar_year")
        .agg(
            F.max_by("residents", F.struct("census_year", "residents")).alias(
                "residents"
            )
        )
    )
    join_keys = ["community_area", "calendar_year"]
    return (
        explode_steps(
            areas.select(field("community_area"), "area_name"), "calendar_year", years
        )
        .join(
            _yearly_totals(incidents, offense_codes, "community_area"),
            join_keys,
            "left",
        )
        .join(population, join_keys, "left")
        .fillna(0, ["count", "violent"])
        .select(
            *join_keys,
            "area_name",
            "count",
            "violent",
            "residents",
            F.try_divide(F.col("count") * _PER_RESIDENTS, "residents").alias("rate"),
            F.try_divide(F.col("violent") * _PER_RESIDENTS, "residents").alias(
                "violent_rate"
            ),
        )
    )


def harm_per_officer(
    incidents: DataFrame,
    beats: DataFrame,
    offense_codes: DataFrame,
    years: range = EXPORT_YEARS,
) -> DataFrame:
    """Compute each beat's yearly harm, harm per officer and district rank by total harm."""
    staffing = beats.select(field("beat"), field("district"), "officers")
    rank_window = Window.partitionBy("district", "calendar_year").orderBy(
        F.desc("harm")
    )
    return (
        explode_steps(staffing, "calendar_year", years)
        .join(
            _yearly_totals(incidents, offense_codes, "beat"),
            ["beat", "calendar_year"],
            "left",
        )
        .fillna(0, ["count", "harm"])
        .select(
            "beat",
            "calendar_year",
            "district",
            "count",
            "harm",
            F.try_divide("harm", "officers").alias("harm_per_officer"),
            F.rank().over(rank_window).alias("harm_rank"),
        )
    )


def area_rates_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly offense rates per community area, normalized by population for comparison."""
    tables = ("incidents", "community_areas", "area_census", "offense_codes")
    return resident_rates(*(read_dataset(spark, data_dir, name) for name in tables))


def beat_harm_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beat's yearly workload, weighted by offense severity."""
    return harm_per_officer(
        read_incidents(spark, data_dir),
        read_dataset(spark, data_dir, "beats"),
        read_dataset(spark, data_dir, "offense_codes"),
    )


def _yearly_totals(
    incidents: DataFrame, offense_codes: DataFrame, area_col: str
) -> DataFrame:
    """Compute yearly totals per area, pre-aggregating by offense code to shrink the lookup join."""
    counts_by_code = (
        select_typed_fields(incidents, [area_col, "calendar_year"], ["iucr"])
        .groupBy(area_col, "calendar_year", "iucr")
        .count()
    )
    count = F.col("count")
    return (
        with_offense_attributes(counts_by_code, offense_codes)
        .groupBy(area_col, "calendar_year")
        .agg(
            F.sum(count).alias("count"),
            F.sum(count * F.col("is_violent").cast("int")).alias("violent"),
            F.sum(count * F.col("harm_weight")).alias("harm"),
        )
    )
