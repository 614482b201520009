"""Column expression helpers shared by the operators that avoid Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions inside a lambda, but it does bind its argument.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, 1, ..., count - 1]``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def bisect_count(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the largest count up to ``limit`` that satisfies ``predicate``.

    The predicate must be monotonic: if true for a count, it must be true for all smaller counts.
    """
    return F.aggregate(
        F.reverse(_powers_of_two(limit)),
        F.lit(0),
        lambda count, step: F.when(count + step > limit, count)
        .when(predicate(count + step), count + step)
        .otherwise(count),
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in O(log n) passes."""
    return let(
        numbers,
        lambda values: F.aggregate(
            _powers_of_two(F.size(values)),
            values,
            lambda totals, step: F.transform(
                totals,
                lambda total, i: total + F.coalesce(F.get(totals, i - step), F.lit(0)),
            ),
        ),
    )


def _powers_of_two(limit: Column) -> Column:
    return F.transform(
        index_range(F.length(F.bin(limit))),
        lambda bit: F.call_function("shiftleft", F.lit(1), bit),
    )
