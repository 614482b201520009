"""Parsers for inconsistently formatted labels, codes and flags. Invalid input never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_CODE_PATTERN = r"^ *\d{1,9}(?:\.0)? *\z"
_OFFENSE_CODE_WIDTH = 4


def folded(text: Column) -> Column:
    """Trim and uppercase the text for case-insensitive comparison."""
    return F.upper(F.trim(text))


def code_number(text: Column) -> Column:
    """Parse an area code or coordinate as an integer: ``007``, ``7`` and ``7.0`` all give 7."""
    return F.when(
        text.rlike(_NUMERIC_CODE_PATTERN), F.substring_index(text, ".", 1).cast("int")
    )


def flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively; return null for anything else."""
    normalised = folded(text)
    return F.when(normalised == "TRUE", True).when(normalised == "FALSE", False)


def offense_code(text: Column) -> Column:
    """Normalise an offense code to the published format, restoring missing leading zeros."""
    code = folded(text)
    return F.lpad(code, F.greatest(F.length(code), F.lit(_OFFENSE_CODE_WIDTH)), "0")
