"""Consistency checks for category labels and offense codes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.text import folded
from blotter.operators.fields import field
from blotter.sources.datasets import read_dataset, read_incidents


def build_canonical_category_map(incidents: DataFrame) -> DataFrame:
    """Map each category label to its most frequent variant, ignoring case and non-alphanumerics."""
    label = F.col("primary_type")
    variant_window = Window.partitionBy(
        F.regexp_replace(F.upper(label), r"[^\p{L}\p{Nd}]", "")
    )
    return (
        incidents.filter(label.isNotNull())
        .groupBy("primary_type")
        .count()
        .select(
            "*",
            F.first(label)
            .over(variant_window.orderBy(F.desc("count"), label))
            .alias("canonical_type"),
            F.sum("count").over(variant_window).alias("canonical_count"),
        )
    )


def audit_offense_codes(incidents: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Count each code and category combination and validate it against the published code list."""
    category = folded(F.col("primary_type"))
    reference_codes = offense_codes.select("iucr", category.alias("listed_type"))
    status = (
        F.when(F.col("iucr").isNull(), "no_code")
        .when(F.col("listed_type").isNull(), "unlisted")
        .when(F.col("primary_type").isNull(), "no_category")
        .when(F.col("primary_type") != F.col("listed_type"), "mismatch")
        .otherwise("ok")
    )
    return (
        incidents.groupBy("iucr", "primary_type")
        .count()
        .groupBy(field("iucr"), category.alias("primary_type"))
        .agg(F.sum("count").alias("count"))
        .join(reference_codes, "iucr", "left")
        .select("iucr", "primary_type", "listed_type", status.alias("status"), "count")
    )


def category_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spelling of a category with its canonical label."""
    return build_canonical_category_map(read_incidents(spark, data_dir))


def offense_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate reported offense codes and categories against the published code list."""
    return audit_offense_codes(
        read_incidents(spark, data_dir), read_dataset(spark, data_dir, "offense_codes")
    )
