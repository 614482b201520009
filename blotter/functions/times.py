"""Helpers for report timestamps: 12-hour wall-clock strings with no time zone or daylight saving.

A calendar-aware regex validates each string before Spark parses it. Parsing therefore never
throws, and the result does not depend on the session's ANSI mode or time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp format of the export. Leading zeros are usually present, but may be missing.
TIME_FORMAT = "M/d/yyyy h:m:s a"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = date(1970, 1, 1)


def _time_pattern(leading_zero: str) -> str:
    """Build a regex for valid timestamps, given the subpattern that matches a leading zero."""
    one_to_twelve = f"(?:{leading_zero}[1-9]|1[0-2])"
    minute_or_second = rf"(?:{leading_zero}\d|[1-5]\d)"
    multiple_of_four = "(?:0[48]|[2468][048]|[13579][26])"
    non_leap_day = (
        rf"(?:{one_to_twelve}/(?:{leading_zero}[1-9]|1\d|2[0-8])"
        rf"|(?:{leading_zero}[13-9]|1[0-2])/(?:29|30)"
        rf"|(?:{leading_zero}[13578]|1[02])/31)/(?!0000)\d\d\d\d"
    )
    leap_day = rf"{leading_zero}2/29/(?:\d\d{multiple_of_four}|{multiple_of_four}00)"
    time_of_day = f"{one_to_twelve}:{minute_or_second}:{minute_or_second} [AaPp][Mm]"
    return f"(?:{non_leap_day}|{leap_day}) {time_of_day}"


_VALID_TIME_PATTERN = rf"^ *{_time_pattern('0?')} *\z"
_PADDED_TIME_PATTERN = rf"^{_time_pattern('0')}\z"


def is_valid_time(text: Column) -> Column:
    """Check whether the text is a valid timestamp; return null for null input."""
    return text.rlike(_VALID_TIME_PATTERN)


def parse_time(text: Column) -> Column:
    """Parse the text as ``TIMESTAMP_NTZ``; return null if it is invalid."""
    return F.when(
        is_valid_time(text), F.to_timestamp_ntz(F.trim(text), F.lit(TIME_FORMAT))
    )


def parse_day(text: Column) -> Column:
    """Return the date of :func:`parse_time`, with a fast path for the usual zero-padded text."""
    year, month, day, *_ = _extract_time_parts(text)
    return F.when(
        text.rlike(_PADDED_TIME_PATTERN), F.make_date(year, month, day)
    ).otherwise(parse_time(text).cast("date"))


def parse_time_strict(text: Column) -> Column:
    """Like :func:`parse_time`, but fail the job on invalid non-null input."""
    return _raise_if_unparsed(parse_time(text), text)


def require_day(text: Column) -> Column:
    """Like :func:`parse_day`, but fail the job on invalid non-null input."""
    return _raise_if_unparsed(parse_day(text), text)


def parse_instant(text: Column, time_zone: str) -> Column:
    """Parse a zero-padded timestamp in ``time_zone`` as an instant; return null for other text."""
    year, month, day, hour, minute, second = _extract_time_parts(text)
    midnight = F.unix_date(F.make_date(year, month, day)).cast("long") * SECONDS_PER_DAY
    local_as_utc = F.timestamp_seconds(
        midnight + hour * SECONDS_PER_HOUR + minute * 60 + second
    )
    return F.when(
        text.rlike(_PADDED_TIME_PATTERN), F.to_utc_timestamp(local_as_utc, time_zone)
    )


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_number(day: Column) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_from_number(number: Column) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return F.make_date(
        F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)
    )


def month_numbers(years: range) -> range:
    """Return the :func:`month_number` of every month in the given years."""
    return range(years.start * 12, years.stop * 12)


def day_number(day: date) -> int:
    """Return the days since the Unix epoch, matching Spark's ``unix_date``."""
    return (day - _EPOCH).days


def day_from_number(epoch_day: int) -> date:
    """Return the date with the given :func:`day_number`."""
    return _EPOCH + timedelta(epoch_day)


def day_numbers(years: range) -> range:
    """Return the :func:`day_number` of every day in the given years."""
    return range(
        day_number(date(years.start, 1, 1)), day_number(date(years.stop, 1, 1))
    )


def wall_seconds(time: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to whole wall-clock seconds since 1970-01-01."""
    elapsed = time - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.floor(elapsed.cast("decimal(18, 6)")).cast("long")


def _raise_if_unparsed(parsed: Column, text: Column) -> Column:
    parse_error = F.raise_error(F.concat(F.lit("invalid time: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def _extract_time_parts(text: Column) -> list[Column]:
    """Extract year, month, day, hour (0-23), minute and second from ``MM/dd/yyyy hh:mm:ss a``."""
    spans = ((7, 4), (1, 2), (4, 2), (12, 2), (15, 2), (18, 2))
    year, month, day, hour, minute, second = (
        F.substring(text, *s).cast("int") for s in spans
    )
    is_pm = F.substring(text, 21, 1).isin("P", "p").cast("int")
    return [year, month, day, hour % 12 + is_pm * 12, minute, second]
