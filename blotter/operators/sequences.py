"""Skew-resistant window operations over each key's time-ordered events.

A plain window would sort all rows of a hot key in one task. Instead, events are partitioned into
daily buckets that are processed independently. A second window then combines only the few rows at
each bucket boundary, so its size is bounded by the number of days rather than the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blotter.operators.bounded import materialize_for_join
from blotter.storage import materialize


def with_previous_time(events: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Add ``previous_time`` from the key's preceding event. Timestamps must be unique per key."""
    bucket_window = _ordered_window(keys, "_stretch", time)
    boundary_window = _ordered_window(keys, "_lane", time)
    previous = F.col("previous_time")
    return (
        events.withColumn("_stretch", _time_bucket(time))
        .withColumn("previous_time", F.lag(time).over(bucket_window))
        .withColumn(
            "_lane",
            _boundary_partition_key(
                previous.isNull() | F.lead(time).over(bucket_window).isNull()
            ),
        )
        .withColumn(
            "previous_time", F.coalesce(previous, F.lag(time).over(boundary_window))
        )
        .drop("_stretch", "_lane")
    )


def collapse_runs(
    states: DataFrame, keys: Sequence[str], time: str, state: str
) -> DataFrame:
    """Keep the rows at which a key's state changes, and add ``until``, the time of the next change.

    Timestamps must be unique per key, and ``state`` must not be null.
    """
    bucket_window = _ordered_window(keys, "_stretch", time)
    boundary_window = _ordered_window(keys, "_lane", time)
    bucket_changes = (
        states.withColumn("_stretch", _time_bucket(time))
        .withColumn(
            "_repeats", F.col(state).eqNullSafe(F.lag(state).over(bucket_window))
        )
        .filter(~F.col("_repeats"))
        .withColumns(
            {
                "_place": F.row_number().over(bucket_window),
                "until": F.lead(time).over(bucket_window),
            }
        )
    )
    # A bucket's first row may just continue the previous run, which then ends at the second row.
    is_boundary = (F.col("_place") <= 2) | F.col("until").isNull()
    return (
        bucket_changes.withColumn("_lane", _boundary_partition_key(is_boundary))
        .withColumn(
            "_repeats", F.col(state).eqNullSafe(F.lag(state).over(boundary_window))
        )
        .filter((F.col("_place") > 1) | ~F.col("_repeats"))
        .withColumn("until", F.coalesce("until", F.lead(time).over(boundary_window)))
        .drop("_stretch", "_lane", "_place", "_repeats")
    )


def with_next_marked_time(
    events: DataFrame, keys: Sequence[str], time: str, is_marked: Column
) -> DataFrame:
    """Add ``next_marked``: the key's first marked time at or after each row (an as-of join)."""
    marked_time = F.min(F.when(is_marked, F.col(time)))
    timestamps = materialize(
        events.groupBy(*keys, time).agg(marked_time.alias("_marked"))
    )
    timestamps = timestamps.withColumn("_stretch", _time_bucket(time))
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(F.desc(time))
    later_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_after_bucket = (
        timestamps.groupBy(*keys, "_stretch")
        .agg(F.min("_marked").alias("_first"))
        .select(
            *keys,
            "_stretch",
            F.min("_first").over(later_buckets_window).alias("_later"),
        )
    )
    next_marked_times = timestamps.join(next_after_bucket, [*keys, "_stretch"]).select(
        *keys,
        time,
        F.coalesce(F.min("_marked").over(bucket_window), "_later").alias("next_marked"),
    )
    return events.join(materialize_for_join(next_marked_times), [*keys, time])


def _time_bucket(time: str) -> Column:
    return F.col(time).cast("date")


def _ordered_window(keys: Sequence[str], partition_col: str, time: str) -> WindowSpec:
    return Window.partitionBy(*keys, partition_col).orderBy(time)


def _boundary_partition_key(is_boundary: Column) -> Column:
    """Return the row's bucket, or null for boundary rows so they share one partition per key."""
    return F.when(~is_boundary, F.col("_stretch"))
