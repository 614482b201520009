"""Add parsed date, month and timestamp columns to reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import month_start, parse_day, parse_instant, require_day


def with_dates(
    reports: DataFrame, strict: bool = True, column: str = "date_text"
) -> DataFrame:
    """Prepend ``new_date`` and ``month`` columns, keeping every row.

    Invalid input fails the job if ``strict``; otherwise it yields null dates, as null input does.
    """
    day = (require_day if strict else parse_day)(F.col(column))
    return reports.select(day.alias("new_date"), "*").select(
        "new_date", month_start(F.col("new_date")).alias("month"), *reports.columns
    )


def with_timestamp(
    reports: DataFrame, time_zone: str = "UTC", column: str = "date_text"
) -> DataFrame:
    """Append ``timestamp``, parsed in ``time_zone``; null unless valid and fully zero-padded."""
    return reports.withColumn("timestamp", parse_instant(F.col(column), time_zone))
