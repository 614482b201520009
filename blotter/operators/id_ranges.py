"""Range filters for data skipping when looking up a batch of ids in a table sorted by id."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLICES = 4096
_MAX_RANGES = 32


def build_id_range_filter(batch: DataFrame) -> Column:
    """Build a predicate of a few ranges that cover every ``id`` in a materialized batch.

    The ranges exclude the widest gaps between ids, which the scan skips using Parquet statistics.
    A batch of new reports with some scattered corrections therefore reads little of the history.
    """
    ((min_id, max_id),) = batch.agg(F.min("id"), F.max("id")).collect()
    if min_id is None:
        return F.lit(False)
    bucket = F.shiftright("id", ((max_id - min_id) // _SLICES).bit_length())
    bucket_bounds = batch.groupBy(bucket).agg(
        F.min("id").alias("low"), F.max("id").alias("high")
    )
    spans = sorted(bucket_bounds.collect())
    indexes_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1].high - spans[i].low
    )
    starts = sorted([0, *indexes_by_gap[: _MAX_RANGES - 1]])
    ranges = zip(starts, [*starts[1:], len(spans)])
    return reduce(
        or_, (F.col("id").between(spans[a].low, spans[b - 1].high) for a, b in ranges)
    )
