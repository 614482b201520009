"""Predefined queries that each run one operator on a dataset's documents with standard parameters.

They return counts and checksums for comparing runs. Call the operators directly to get the texts
and token ids.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.byte_pairs import encode_texts
from blotter.llm.corpus import read_documents, read_labels, tokenizer_file
from blotter.llm.jaccard_join import group_near_duplicates
from blotter.llm.line_dedup import remove_repeated_lines
from blotter.llm.packing import pack_documents
from blotter.llm.quality import evaluate_quality, learn_quality_rules
from blotter.llm.repeated_bytes import remove_repeated_bytes
from blotter.llm.repeated_windows import remove_repeated_windows
from blotter.llm.secrets import CREDENTIAL_KINDS, find_secrets
from blotter.llm.toxicity import score_toxicity

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.3


def equivalent_sql(query: str) -> str:
    """Read a query's equivalent DuckDB SQL from the file of that name next to this module."""
    return Path(__file__).with_name(f"{query}.sql").read_text("utf-8")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    ranks_path = tokenizer_file("byte_bpe_50k.tiktoken")
    return encode_texts(
        read_documents(spark, data_dir), ranks_path, round_trip=True
    ).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pieces of 4,096-token sequences that each match the corpus's source mixture."""
    docs = read_documents(spark, data_dir)
    return pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the base and learned rules."""
    docs = read_documents(spark, data_dir)
    rules = learn_quality_rules(docs, read_labels(spark, data_dir, "quality"))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(docs, rules).select(
        "doc_id",
        *(f"counts.{name}" for name in count_fields),
        "base_failed",
        "kept",
        "rejected_by",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest examples, holding out 25% of the labels."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    train_labels = read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    return score_toxicity(read_documents(spark, data_dir), train_labels).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.col("evidence.doc_id").alias("nearest_examples"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and checksums after removing repeated 35-word passages."""
    return remove_repeated_windows(read_documents(spark, data_dir), width=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and checksums after removing repeated 400-byte substrings."""
    return remove_repeated_bytes(read_documents(spark, data_dir), width=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, allowing one edit per 8 characters, up to 3."""
    cleaned = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-confidence secret counts and checksum, and all spans as text."""

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*names))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        texts = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(texts, ",")

    strong_kinds = [kind.name for kind in CREDENTIAL_KINDS if not kind.weak]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a 75% Jaccard threshold on five-word shingles."""
    return group_near_duplicates(
        read_documents(spark, data_dir), threshold=0.75, shingle_words=5
    )
