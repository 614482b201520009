"""Inputs for the corpus jobs: documents, labels and tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one label column, ``quality`` or ``toxic``, as ``doc_id`` and ``label``."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels_df.select("doc_id", F.col(label_col).alias("label"))


def tokenizer_file(file_name: str) -> str:
    """Return a file's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def document_key() -> Column:
    """Return a null-safe 16-byte hash key of ``doc_id`` and ``text``."""
    doc_id_str = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(":", doc_id_str, "text")))


def with_text(docs_df: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if it is present."""
    updates = {"text": text}
    if "n_chars" in docs_df.columns:
        updates["n_chars"] = F.length(text).cast("long")
    return docs_df.withColumns(updates)


def sample_labels(labels_df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct ids by hash, each with a ``label`` of 0 or 1.

    Rows with a null are ignored. Conflicting labels are resolved by majority vote; ties go to 1.
    """
    valid_df = labels_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    majority_df = valid_df.groupBy("doc_id").agg(
        (F.avg("label") >= 0.5).cast("int").alias("label")
    )
    return majority_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
