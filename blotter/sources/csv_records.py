"""Parse CSV incident records by field position and classify malformed lines.

Spark's CSV reader tolerates misplaced quotes, accepts ``NaN`` as a number, validates only the
columns a query selects, and can carry part of a malformed line into the next record. Each raw line
is therefore validated and split independently, using built-in string functions.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from blotter.functions.times import is_valid_time
from blotter.schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.sources.text_files import read_record_lines

ERROR_TYPES = ("bad_shape", "bad_number", "bad_date")

_NUMERIC_FIELDS = [
    field for field in INCIDENT_SCHEMA if isinstance(field.dataType, NumericType)
]
_INTEGER_PATTERN = r"^[+-]?\d++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


@dataclass(frozen=True)
class Dialect:
    """CSV dialect of a delivery. Quotes inside a quoted field are always escaped by doubling."""

    separator: str = ","
    quote: str = '"'
    header: bool = True

    @property
    def options(self) -> dict[str, str | bool]:
        """Spark CSV options for reading and writing this dialect without altering values."""
        return {
            "sep": self.separator,
            "quote": self.quote,
            "escape": self.quote,
            "charToEscapeQuoteEscaping": self.quote,
            "header": self.header,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def split(self, line: Column, num_fields: int) -> Column:
        """Split a line into values (null if empty). Return null for bad quoting or field count."""
        separator = re.escape(self.separator)
        quote = re.escape(self.quote)
        unquoted_field = f"[^{quote}{separator}]*+"
        any_field = f"(?:(?:{quote}[^{quote}]*+{quote})++|{unquoted_field})"

        def line_matches(leading_field: str) -> Column:
            return line.rlike(
                rf"^(?:{leading_field}{separator}){{{num_fields - 1}}}+{any_field}\z"
            )

        # Fast path: most lines quote only their last field, so a plain split with a limit works.
        padded = F.concat(line, F.lit(self.separator))
        tokens = F.when(
            line_matches(unquoted_field), F.split(line, separator, num_fields)
        ).when(
            line_matches(any_field),
            F.regexp_extract_all(padded, F.lit(f"({any_field}){separator}")),
        )
        return F.transform(tokens, self._unquoted)

    def _unquoted(self, field: Column) -> Column:
        quote = F.lit(self.quote)
        doubled_quote = F.lit(self.quote * 2)
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), doubled_quote, quote
        )
        return F.when(
            field.startswith(quote), F.when(field != doubled_quote, unescaped)
        ).when(field != "", field)


STANDARD_CSV = Dialect()


def scan_csv(
    spark: SparkSession,
    pattern: str,
    dialect: Dialect = STANDARD_CSV,
    allow_no_files: bool = False,
) -> DataFrame:
    """Read all matching files into 22 string columns. A malformed line fails the job."""
    lines = read_record_lines(spark, pattern, dialect.header, allow_no_files)
    error = F.when(F.col("fields").isNull(), "bad_shape")
    return _fail_on_invalid_records(
        _with_text_fields(lines, dialect).withColumn("fault", error)
    )


def parse_records(
    lines: DataFrame, dialect: Dialect = STANDARD_CSV, check_dates: bool = True
) -> DataFrame:
    """Parse ``line_text`` into 22 typed columns and ``fault`` (first ERROR_TYPES match or null)."""
    has_bad_number = reduce(
        or_,
        (~_is_number(F.col(field.name), field.dataType) for field in _NUMERIC_FIELDS),
    )
    error = F.when(F.col("fields").isNull(), "bad_shape").when(
        has_bad_number, "bad_number"
    )
    if check_dates:
        error = error.when(~is_valid_time(F.col("date_text")), "bad_date")
    casts = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in _NUMERIC_FIELDS
    }
    return (
        _with_text_fields(lines, dialect)
        .withColumns({**casts, "fault": error})
        .drop("fields")
    )


def read_reports(
    spark: SparkSession,
    pattern: str,
    dialect: Dialect = STANDARD_CSV,
    check_dates: bool = False,
    allow_no_files: bool = False,
) -> DataFrame:
    """Read all matching files with the incident schema. Any invalid record fails the job."""
    lines = read_record_lines(spark, pattern, dialect.header, allow_no_files)
    return _fail_on_invalid_records(parse_records(lines, dialect, check_dates))


def _fail_on_invalid_records(records: DataFrame) -> DataFrame:
    error_message = F.format_string("%s in %s: %s", "fault", "file_name", "line_text")
    # Apply the assertion as a filter so that column pruning cannot remove it.
    assertion = F.assert_true(F.col("fault").isNull(), error_message).isNull()
    return records.filter(assertion).select(*INCIDENT_COLUMNS)


def _with_text_fields(lines: DataFrame, dialect: Dialect) -> DataFrame:
    fields = dialect.split(F.col("line_text"), len(INCIDENT_COLUMNS))
    field_exprs = [
        f"get(fields, {i}) AS {name}" for i, name in enumerate(INCIDENT_COLUMNS)
    ]
    # The explode ensures each line is split once, however many downstream filters use its fields.
    return lines.withColumn("fields", F.explode(F.array(fields))).selectExpr(
        "*", *field_exprs
    )


def _is_number(text: Column, data_type: NumericType) -> Column:
    """Validate numeric text (null if null). A cast alone would accept spaces, ``NaN`` and hex."""
    if isinstance(data_type, IntegralType):
        return text.rlike(_INTEGER_PATTERN) & (
            text.isNull() | text.try_cast(data_type).isNotNull()
        )
    return text.rlike(_DECIMAL_PATTERN)
