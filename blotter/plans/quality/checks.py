"""Data quality checks for a newly loaded raw table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField

from blotter.operators.fields import field, select_typed_fields
from blotter.operators.ranking import most_frequent
from blotter.sources.datasets import read_dataset, read_incidents


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and distinct counts per column, plus max length and mode for string columns.

    All statistics are derived from value counts computed in a single scan.
    """
    string_values = F.array(*map(_cast_to_string, df.schema))
    value_counts = df.select(F.posexplode(string_values).alias("position", "value"))
    value_counts = value_counts.groupBy("position", "value").count()
    # Add a placeholder row per column so that an empty table still produces a profile.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    value, count = F.col("value"), F.col("count")
    is_text = F.col("position").isin(
        [
            i
            for i, column in enumerate(df.schema)
            if isinstance(column.dataType, StringType)
        ]
    )
    text_value = F.when(is_text, value)
    return (
        value_counts.union(placeholders)
        .groupBy("position")
        .agg(
            F.get(F.lit(df.columns), "position").alias("column_name"),
            F.sum(count).alias("total_rows"),
            F.sum(F.when(value.isNull(), count)).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(text_value)).alias("max_length"),
            most_frequent(text_value).alias("top_value"),
            F.max(F.when(text_value.isNotNull(), count)).alias("top_rows"),
        )
        .drop("position")
    )


def count_rule_violations(incidents: DataFrame, beats: DataFrame) -> DataFrame:
    """Count checked and failed rows per filing year and validation rule."""
    row_rules = _build_row_rules()
    fields = [
        "id",
        "incident_year",
        "occurred_at",
        "updated_at",
        "arrest",
        "domestic",
        "x",
    ]
    valid_beats = beats.select(
        field("beat"), field("district"), F.lit(True).alias("listed")
    ).distinct()
    counts_by_beat = (
        select_typed_fields(incidents, optional=[*fields, "beat", "district"])
        .groupBy("incident_year", "beat", "district")
        .agg(
            F.count("*").alias("checked_rows"),
            *(
                F.count_if(is_violated).alias(rule)
                for rule, is_violated in row_rules.items()
            ),
        )
        .join(valid_beats, ["beat", "district"], "left")
        .withColumn(
            "beat_mismatch", F.when(F.col("listed").isNull(), F.col("checked_rows"))
        )
    )
    rules = [*row_rules, "beat_mismatch", "id_repeated"]
    return (
        counts_by_beat.unionByName(
            _count_duplicate_id_rows(incidents), allowMissingColumns=True
        )
        .groupBy("incident_year")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ["checked_rows", *rules]
            )
        )
        .unpivot(["incident_year", "checked_rows"], rules, "rule", "failed_rows")
        .select("incident_year", "rule", "checked_rows", "failed_rows")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw incidents table."""
    return profile_columns(read_incidents(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each yearly export that violate each validation rule."""
    return count_rule_violations(
        read_incidents(spark, data_dir), read_dataset(spark, data_dir, "beats")
    )


def _cast_to_string(column: StructField) -> Column:
    value = F.col(column.name)
    if isinstance(column.dataType, FractionalType):
        # Normalize -0.0, which equals 0.0 but casts to a different string.
        value = F.when(value == 0, F.abs(value)).otherwise(value)
    return value.cast("string")


def _build_row_rules() -> dict[str, Column]:
    """Return the violation condition for each row-level rule, keyed by rule name."""
    return {
        "id_missing": F.col("id").isNull(),
        "time_missing": F.col("occurred_at").isNull(),
        "year_mismatch": F.year("occurred_at") != F.col("incident_year"),
        "updated_before_event": F.col("updated_at") < F.col("occurred_at"),
        "flag_unknown": F.col("arrest").isNull() | F.col("domestic").isNull(),
        "point_missing": F.col("x").isNull(),
    }


def _count_duplicate_id_rows(incidents: DataFrame) -> DataFrame:
    return (
        incidents.filter(F.col("id").isNotNull())
        .groupBy("id", "incident_year")
        .count()
        .withColumn("rows_of_id", F.sum("count").over(Window.partitionBy("id")))
        .filter(F.col("rows_of_id") > 1)
        .select("incident_year", F.col("count").alias("id_repeated"))
    )
