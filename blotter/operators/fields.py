"""Typed report fields. All jobs use these shared definitions to parse the raw string columns."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import code_number, flag, folded, offense_code
from blotter.functions.times import month_number, month_start, parse_day, parse_time


def _parse_report_day() -> Column:
    return parse_day(F.col("date_text"))


def _coordinate(axis: str) -> Column:
    """Parse one coordinate of the report's location. The source uses 0 for unknown locations."""
    coords = {name: code_number(F.col(f"{name}_coordinate")) for name in ("x", "y")}
    return F.when(coords["x"].cast("long") * coords["y"] > 0, coords[axis]).cast("long")


_FIELD_PARSERS: dict[str, Callable[[], Column]] = {
    "occurred_at": lambda: parse_time(F.col("date_text")),
    "updated_at": lambda: parse_time(F.col("updated_on")),
    "new_date": _parse_report_day,
    "day_number": lambda: F.unix_date(_parse_report_day()),
    "month": lambda: month_start(_parse_report_day()),
    "month_number": lambda: month_number(_parse_report_day()),
    "calendar_year": lambda: F.year(_parse_report_day()),
    "category": lambda: folded(F.col("primary_type")),
    "place": lambda: folded(F.col("location_description")),
    "block": lambda: folded(F.col("block")),
    "iucr": lambda: offense_code(F.col("iucr")),
    "arrest": lambda: flag(F.col("arrest")),
    "domestic": lambda: flag(F.col("domestic")),
    "beat": lambda: code_number(F.col("beat")),
    "district": lambda: code_number(F.col("district")),
    "ward": lambda: code_number(F.col("ward")),
    "community_area": lambda: code_number(F.col("community_area")),
    "x": lambda: _coordinate("x"),
    "y": lambda: _coordinate("y"),
}


@cache
def field(name: str) -> Column:
    """Return the parsed field ``name``, or the raw column if it has no parser."""
    return _FIELD_PARSERS[name]().alias(name) if name in _FIELD_PARSERS else F.col(name)


def select_typed_fields(
    reports: DataFrame, required: Sequence[str] = (), optional: Sequence[str] = ()
) -> DataFrame:
    """Select the named fields, dropping rows where any required field is null."""
    names = [*required, *optional]
    selected = reports.select(*map(field, names))
    parsed_cols = [name for name in names if name in _FIELD_PARSERS]
    if parsed_cols:
        selected = with_pushdown_barrier(selected, parsed_cols)
    for name in required:
        selected = selected.filter(F.col(name).isNotNull())
    return selected


def prefilter_by_year(
    reports: DataFrame, first_year: int = 1, last_year: int = 9999
) -> DataFrame:
    """Filter reports to a year range using the raw date string, before any field is parsed.

    Reports with an invalid timestamp may still pass the filter.
    """
    year = F.substring(F.substring_index("date_text", "/", -1), 1, 4)
    return reports.filter(year.between(f"{first_year:04}", f"{last_year:04}"))


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on ``columns`` so later filters do not re-evaluate them.

    The optimizer pushes a filter below a projection by inlining the projected expression, which
    doubles the cost of parsing. It cannot push down a filter on a generator's output.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        df.columns
    )


def point_counts(reports: DataFrame) -> DataFrame:
    """Return the ``count`` of reports at each distinct ``x``, ``y`` point."""
    return select_typed_fields(reports, ["x", "y"]).groupBy("x", "y").count()
