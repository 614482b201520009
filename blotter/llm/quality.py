"""Quality filtering with interpretable rules learned from labelled documents.

Two base rules always apply: a document must have at least 50 words, and at most half of them may be
in repeated word trigrams. Documents that pass are classified by a decision list over statistics of
their full text.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import arrays
from blotter.llm.corpus import sample_labels, text_or_empty
from blotter.llm.decision_lists import Rule, first_match, learn_rules
from blotter.llm.words import split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The ASCII characters included in each character count.
_CHARACTER_COUNTS = {
    "n_symbols": b"#*$%&|<>",
    "n_exclamations": b"!?",
    "n_punctuation": b".,;:",
    "n_digits": b"0123456789",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
COUNTS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)

# Features available to rules, each defined as a (numerator, denominator) pair of counts.
STATISTICS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> list[Rule]:
    """Learn ordered rejection rules from ``labels``, where 1 is good and 0 is bad.

    Samples at most ``max_examples`` labelled documents and trains on the distinct texts that pass
    the base rules. Null ids and labels are ignored. Returns no rules unless both classes are
    present.
    """
    labelled = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sample_labels(labels, max_examples)), "doc_id"
    )
    counts = F.col("counts")
    examples = (
        labelled.select(
            "label", F.xxhash64("text").alias("draw"), _text_counts().alias("counts")
        )
        .select(
            "draw",
            "label",
            _fails_base_rules(counts).alias("failed"),
            *_statistics(counts),
        )
        .distinct()
        .orderBy("draw", "label")
        .limit(max_examples)
        .toArrow()
        .to_pandas()
    )
    examples = examples[~examples["failed"]]
    return learn_rules(examples[list(STATISTICS)], examples["label"].to_numpy() == 0)


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``counts``, ``base_failed``, ``rejected_by`` (the matching learned rule) and ``kept``.

    Null or empty text has no words and fails the base rules. Rows are evaluated independently,
    regardless of id, so no shuffle is needed. Existing columns with these names are replaced; all
    others are preserved.
    """
    counts = F.col("counts")
    rule_results = {
        "base_failed": _fails_base_rules(counts),
        "rejected_by": _rejection_reason(counts, rules),
    }
    passes_rules = ~F.col("base_failed") & F.col("rejected_by").isNull()
    return (
        docs.withColumn("counts", _text_counts())
        .withColumns(rule_results)
        .withColumn("kept", passes_rules)
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving the input schema."""
    wrapped = docs.select("text", F.struct("*").alias("document"))
    return evaluate_quality(wrapped, rules).where("kept").select("document.*")


def _fails_base_rules(counts: Column) -> Column:
    num_words = counts["n_words"]
    return (num_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * num_words
    )


def _rejection_reason(counts: Column, rules: Sequence[Rule]) -> Column:
    return first_match(rules, F.struct(*_statistics(counts)))


def _statistics(counts: Column) -> list[Column]:
    return [
        (counts[numerator] / F.greatest(counts[denominator], F.lit(1))).alias(name)
        for name, (numerator, denominator) in STATISTICS.items()
    ]


def _text_counts() -> Column:
    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in arrays.slices_by_size(batch, arrays.SLICE_BYTES // 4):
                texts = batch[row_slice]
                counts = (
                    _word_counts(texts) | _line_counts(texts) | _character_counts(texts)
                )
                columns = [counts[name].astype(np.int64) for name in COUNTS]
                yield pa.StructArray.from_arrays(columns, COUNTS)

    return count_texts(text_or_empty())


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(arrays.lengths_to_offsets(values)[offsets])


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as integer codes in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _factorize_per_text(
    values: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes for (text, value) pairs and the distinct value count of each text."""
    codes = _factorize(
        arrays.parent_indexes(offsets) * len(values) + _factorize(values)
    )
    return codes, _segment_sums(
        arrays.run_start_mask(np.maximum.accumulate(codes)), offsets
    )


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    codes, distinct_counts = _factorize_per_text(words, offsets)
    # Codes are unique to each text, so a trigram spanning two texts never counts as a repeat.
    bigrams = _factorize(codes[:-1] * len(codes) + codes[1:])
    trigrams = _factorize(bigrams[:-1] * len(codes) + codes[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    in_repeated_trigram = np.zeros(len(codes), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True
    return {
        "n_words": np.diff(offsets),
        "word_chars": _segment_sums(pc.utf8_length(words).to_numpy(), offsets),
        "n_distinct_words": distinct_counts,
        "n_repeat_words": _segment_sums(in_repeated_trigram, offsets),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    offsets = arrays.lengths_to_offsets(has_word)[lines.offsets.to_numpy()]
    _, distinct_counts = _factorize_per_text(lines.values.filter(has_word), offsets)
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": np.diff(offsets) - distinct_counts,
    }


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = arrays.flat_bytes(texts)
    byte_to_class = np.full(256, -1, np.int8)
    for class_id, characters in enumerate(_CHARACTER_COUNTS.values()):
        byte_to_class[list(characters)] = class_id
    classes = byte_to_class[data]
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(classes == class_id), offsets))
        for class_id, name in enumerate(_CHARACTER_COUNTS)
    }
