"""Enrich rows with attributes from the published offense code lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_offense_attributes(df: DataFrame, offense_codes: DataFrame) -> DataFrame:
    """Add ``is_violent`` and ``harm_weight`` by ``iucr``; unmatched codes default to false and 0.

    Spark broadcasts the lookup table if its files are within the session's broadcast threshold.
    """
    attributes = offense_codes.select(
        "iucr", (F.col("offense_group") == "violent").alias("is_violent"), "harm_weight"
    )
    return df.join(attributes, "iucr", "left").fillna(
        {"is_violent": False, "harm_weight": 0}
    )
