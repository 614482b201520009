"""Date, month and timestamp columns derived from an incident's timestamp string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import month_start, require_day, parse_time_strict
from blotter.operators.dating import with_dates, with_timestamp
from blotter.sources.datasets import read_incidents


def derive_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend date and month columns to the incidents. Fails on invalid timestamps."""
    return with_dates(read_incidents(spark, data_dir))


def add_timestamp_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a timestamp column, interpreting each incident's time as UTC."""
    return with_timestamp(read_incidents(spark, data_dir))


def parse_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``date_text`` with its parsed wall-clock time. Fails on invalid timestamps."""
    occurred_at = parse_time_strict(F.col("date_text"))
    return read_incidents(spark, data_dir).select(
        "id", "date_text", occurred_at.alias("occurred_at")
    )


def datetime_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``date_text`` with its parsed date. Fails on invalid timestamps."""
    day = require_day(F.col("date_text"))
    return read_incidents(spark, data_dir).select(
        "id", "date_text", day.alias("new_date")
    )


def month_trunc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``date_text`` with its date truncated to the month. Fails on invalid timestamps."""
    month = month_start(require_day(F.col("date_text")))
    return read_incidents(spark, data_dir).select(
        "id", "date_text", month.alias("month")
    )
