"""Detect and aggregate rows that refer to the same case or event."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.times import SECONDS_PER_DAY, wall_seconds
from blotter.operators.bounded import broadcast_if_small
from blotter.operators.fields import select_typed_fields
from blotter.sources.datasets import read_incidents
from blotter.storage import materialize

_INSTANT_KEYS = ["block", "iucr", "occurred_at"]


def roll_up_cases(incidents: DataFrame) -> DataFrame:
    """Aggregate per-victim and duplicate rows into one row per case number."""
    reports = select_typed_fields(
        incidents, ["case_number"], ["id", "occurred_at", "arrest", "category"]
    )
    categories = F.sort_array(F.collect_set("category"))
    return reports.groupBy("case_number").agg(
        F.count("*").alias("source_rows"),
        F.count_distinct("id").alias("reports"),
        F.min("occurred_at").alias("first_time"),
        F.coalesce(F.max("arrest"), F.lit(False)).alias("any_arrest"),
        F.when(F.size(categories) > 0, F.array_join(categories, "|")).alias(
            "categories"
        ),
    )


def find_suspected_duplicates(
    incidents: DataFrame, within_seconds: int = 900
) -> DataFrame:
    """Find reports up to ``within_seconds`` after another case with the same block and offense code.

    Avoids generating all pairs. For reports sharing a timestamp, the earliest report from another
    case is one of two candidates: the earliest report in the lookback window, or the earliest one
    whose case number differs from that report's.
    """
    reports = materialize(
        select_typed_fields(incidents, ["case_number", *_INSTANT_KEYS]).distinct()
    )
    reports = reports.withColumn(
        "filing",
        F.struct(wall_seconds(F.col("occurred_at")).alias("second"), "case_number"),
    )
    candidates = materialize(_get_candidate_reports(reports, within_seconds))
    # Reports ranked after the third at a timestamp share its earliest and runner-up matches.
    third_reports = candidates.filter(F.col("place") == 3).select(
        *_INSTANT_KEYS, "earliest", "runner_up", F.col("case_number").alias("third")
    )
    remaining_reports = reports.join(
        broadcast_if_small(third_reports), _INSTANT_KEYS
    ).filter("case_number > third")
    is_same_case = F.col("earliest.case_number") == F.col("case_number")
    return (
        candidates.drop("place")
        .unionByName(remaining_reports.drop("third"))
        .withColumn(
            "first",
            F.when(is_same_case, F.col("runner_up")).otherwise(F.col("earliest")),
        )
        .filter(F.col("first") < F.col("filing"))
        .select(
            "case_number",
            *_INSTANT_KEYS,
            F.col("first.case_number").alias("first_case_number"),
            (F.col("filing.second") - F.col("first.second")).alias("gap_seconds"),
        )
    )


def case_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per police case, combining its per-victim and duplicate rows."""
    return roll_up_cases(read_incidents(spark, data_dir))


def double_filed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports up to 15 minutes after another case with the same offense and block."""
    return find_suspected_duplicates(read_incidents(spark, data_dir))


def _get_candidate_reports(reports: DataFrame, lookback_seconds: int) -> DataFrame:
    """Find the ``earliest`` and ``runner_up`` matches for the first three reports per timestamp.

    Later reports at a timestamp can be neither, so window partition size is bounded by its time
    span. Each block's timeline is split into buckets of at least a day, and the end of each bucket
    is replicated into the next. Each report emits a probe row at the start of its lookback window,
    and a single pass in descending time order fills in the matches on those rows.
    """
    bucket_seconds = max(lookback_seconds, SECONDS_PER_DAY)
    filing = F.col("filing")
    event_time = F.col("filing.second")
    is_probe = F.col("asks")
    start_bucket = F.floor(event_time / bucket_seconds)
    end_bucket = F.floor((event_time + lookback_seconds) / bucket_seconds)

    def build_entry(bucket: Column, sort_time: Column, probe: bool) -> Column:
        return F.struct(
            bucket.alias("stretch"), sort_time.alias("at"), F.lit(probe).alias("asks")
        )

    entries = F.array(
        build_entry(start_bucket, event_time - lookback_seconds, True),
        build_entry(start_bucket, event_time, False),
        build_entry(end_bucket, event_time, False),
    )
    timestamp_window = Window.partitionBy(*_INSTANT_KEYS).orderBy("case_number")
    later_rows_window = (
        Window.partitionBy("block", "iucr", "stretch")
        .orderBy(F.desc("at"), is_probe, F.desc("case_number"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # When the case number changes, the next report is the runner-up for the run that just ended.
    is_run_end = ~is_probe & (F.col("earliest.case_number") != F.col("case_number"))
    return (
        reports.withColumn("place", F.row_number().over(timestamp_window))
        .filter(F.col("place") <= 3)
        .select(
            "*",
            F.inline(F.slice(entries, 1, (2 + end_bucket - start_bucket).cast("int"))),
        )
        .withColumn(
            "earliest",
            F.last(F.when(~is_probe, filing), ignorenulls=True).over(later_rows_window),
        )
        .withColumn("change", F.when(is_run_end, F.col("earliest")))
        .withColumn(
            "runner_up", F.last("change", ignorenulls=True).over(later_rows_window)
        )
        .filter(is_probe & (F.col("runner_up.second") <= event_time))
        .drop("stretch", "at", "asks", "change")
    )
