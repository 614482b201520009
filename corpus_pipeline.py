"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the previous stage's output documents, and the dataset directory.
Its output is written as Parquet and read back, so executor loss recomputes at most one stage.

All stages but the last preserve their input columns, regardless of name, and keep ``n_chars`` in
sync with the text. The first stage drops null, empty and short texts; the third drops duplicate
rows. Nulls in other columns have no effect, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.corpus import read_documents, read_labels, tokenizer_file
from blotter.llm.jaccard_join import drop_near_duplicates
from blotter.llm.line_dedup import deduplicate_lines
from blotter.llm.packing import pack_documents
from blotter.llm.quality import filter_by_quality, learn_quality_rules
from blotter.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from blotter.llm.secrets import redact_secrets
from blotter.storage import UniqueDirectory


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or fail the base rules or those learned from labels."""
    rules = learn_quality_rules(docs, read_labels(spark, sf_dir, "quality"))
    return filter_by_quality(docs, rules)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose all their words."""
    return deduplicate_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated identifiers and endpoints without dropping rows."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks packed into 4,096-token sequences, mixing sources evenly."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a dataset's documents and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = UniqueDirectory(spark, name)
        docs = stage_dir.store(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
