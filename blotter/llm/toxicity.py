"""Toxicity scoring with exact k-nearest neighbours over TF-IDF cosine similarity.

A term is a lowercased alphanumeric token or its stem. Similarity over the full vocabulary reflects
topic rather than tone, so the features are limited to terms associated with the toxic label, with
IDF computed over the whole corpus. An extra word-count feature distinguishes an isolated mention
from sustained toxicity. Labelled examples are stored in a size-bounded block-max inverted index,
which is queried for each document's neighbours. Their votes are weighted by squared cosine
similarity and calibrated to a probability with Platt scaling, fitted on the examples'
leave-one-out votes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import arrays
from blotter.llm.block_max import BlockMaxIndex
from blotter.llm.corpus import sample_labels, text_or_empty
from blotter.llm.words import Words, split_words
from blotter.session import get_shuffle_partitions
from blotter.storage import UniqueDirectory

STEM_LETTERS = (4, 5)

# A selected term must appear in at least two toxic examples, pass a G-test against the label, and
# exceed the minimum odds ratio. Term counts are capped at three per example.
_OCCURRENCES = 3
_MIN_G_STATISTIC = 24
_MIN_ODDS_RATIO = 4

# Weight of a non-toxic prior added to every vote, so distant neighbours have little influence.
_PRIOR_VOTE = 0.5
_EVIDENCE_TYPE = "array<struct<doc_id: long, label: int, cosine: double>>"


@dataclass(frozen=True)
class TrainingLimits:
    """Training size limits. The defaults keep the broadcast index below 100 MB."""

    examples: int = 32_768
    terms: int = 4_096
    postings: int = 4_000_000


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 15,
    limits: TrainingLimits = TrainingLimits(),
) -> DataFrame:
    """Score each document's toxicity using ``labels`` (1 for toxic, 0 for non-toxic).

    Returns ``doc_id``, a ``score`` from 0 to 1 and ``evidence``: the ``doc_id``, ``label`` and
    ``cosine`` of the nearest examples. Examples are the distinct texts in a sample of the labelled
    documents, bounded by ``limits``. Label rows with a null id or label are ignored.

    A row's score depends only on its full text. Text that is null, empty or has no selected terms
    has no neighbours and gets the baseline score for such examples. With no examples, all scores
    are 0. Every row is scored, even with a null or duplicate id. Other columns are ignored.
    """
    spark = docs.sparkSession
    staging_dir = UniqueDirectory(spark, "toxicity")
    sampled_labels = F.broadcast(
        staging_dir.store(sample_labels(labels, limits.examples))
    )
    docs = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    vocabulary = select_terms(docs.join(sampled_labels, "doc_id"), limits.terms)
    doc_vectors = staging_dir.store(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("draw"),
            _vectorize_text(vocabulary).alias("vector"),
        )
    )
    idf = _compute_idf(doc_vectors, len(vocabulary))
    examples = _sample_examples(
        doc_vectors.join(sampled_labels, "doc_id"), staging_dir, limits
    )
    neighbours = _nearest_neighbours(examples, idf, n_neighbours + 1)

    other_neighbours = F.filter(
        "nearest", lambda example: example["doc_id"] != F.col("doc_id")
    )
    leave_one_out = examples.withColumn("nearest", neighbours).select(
        _weighted_vote(F.slice(other_neighbours, 1, n_neighbours)).alias("vote"),
        "label",
    )
    votes = leave_one_out.toArrow()
    intercept, slope = _fit_platt_scaling(
        votes["vote"].to_numpy(), votes["label"].to_numpy()
    )
    score = 1 / (1 + F.exp(-intercept - slope * _weighted_vote(F.col("evidence"))))
    # Repartition because vectors are so small that an input split holds too many for one task.
    queries = doc_vectors.repartition(get_shuffle_partitions(spark))
    return queries.withColumn("evidence", F.slice(neighbours, 1, n_neighbours)).select(
        "doc_id", score.alias("score"), "evidence"
    )


def select_terms(labelled_docs: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` terms most strongly associated with label 1, sorted alphabetically."""

    def count_terms_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.slices_by_size(batch["text"]):
                terms, doc_indices, term_ids, counts = _term_counts(
                    split_words(batch["text"][chunk])
                )
                is_toxic, counts = batch["label"][chunk].to_numpy()[
                    doc_indices
                ], counts.clip(0, _OCCURRENCES)
                a, b = (
                    np.bincount(term_ids, counts * mask, len(terms))
                    for mask in (is_toxic, 1 - is_toxic)
                )
                yield pa.record_batch(
                    {"term": terms, "toxic": 1.0 * a, "harmless": 1.0 * b}
                )

    with UniqueDirectory(labelled_docs.sparkSession, "examples") as temp_dir:
        distinct_examples = temp_dir.store(
            labelled_docs.select("text", "label").distinct()
        )
        class_counts = dict(distinct_examples.groupBy("label").count().collect())
        if len(class_counts) < 2:
            return []
        a, b = F.sum("toxic"), F.sum("harmless")
        c = _OCCURRENCES * class_counts[1] - a
        d = _OCCURRENCES * class_counts[0] - b
        marginals = _sum_x_log_x(a + b, c + d, a + c, b + d)
        g_statistic = 2 * (_sum_x_log_x(a, b, c, d, a + b + c + d) - marginals)
        is_strong = (a > _OCCURRENCES) & (a * d > _MIN_ODDS_RATIO * b * c)
        top_terms = (
            distinct_examples.mapInArrow(
                count_terms_by_label, "term string, toxic double, harmless double"
            )
            .groupBy("term")
            .agg(g_statistic.alias("g"), is_strong.alias("is_strong"))
            .filter(F.col("is_strong") & (F.col("g") >= _MIN_G_STATISTIC))
            .orderBy(F.desc("g"), "term")
            .limit(limit)
        )
        return sorted(row.term for row in top_terms.collect())


def _sum_x_log_x(*counts: Column) -> Column:
    return sum(count * F.log(F.greatest(count, F.lit(1.0))) for count in counts)


def _term_counts(
    words: Words, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary (all terms by default) and sorted (document, term, count) COO arrays."""
    encoded = words.values.dictionary_encode()
    tokens = pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), r"[^\pL\pN]+")
    token_lengths = pc.utf8_length(tokens.values).to_numpy()
    terms = [tokens.values.filter(token_lengths > 0)]
    token_indices = [np.flatnonzero(token_lengths > 0)]
    for length in STEM_LETTERS:
        stems = pc.utf8_slice_codeunits(
            tokens.values.filter(token_lengths >= length), 0, length
        )
        terms.append(pc.binary_join_element_wise(stems, "-", ""))
        token_indices.append(np.flatnonzero(token_lengths >= length))
    terms = pa.concat_arrays(terms)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
    word_ids = tokens.value_parent_indices().to_numpy()[np.concatenate(token_indices)][
        term_ids >= 0
    ]
    term_ids = term_ids[term_ids >= 0][np.argsort(word_ids, kind="stable")]

    term_offsets = arrays.lengths_to_offsets(
        np.bincount(word_ids, None, len(encoded.dictionary))
    )
    codes = encoded.indices.to_numpy()
    lengths = np.diff(term_offsets)[codes]
    flat_indices = np.repeat(arrays.parent_indexes(words.offsets), lengths) * len(
        vocabulary
    )
    flat_indices += term_ids[arrays.concat_ranges(term_offsets[codes], lengths)]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return vocabulary, *np.divmod(flat_indices, max(len(vocabulary), 1)), counts


def _vectorize_text(vocabulary: list[str]) -> Column:
    @F.arrow_udf("terms array<long>, counts array<long>, n_words long")
    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary_array = pa.array(vocabulary, pa.string())
        for texts in batches:
            for chunk in arrays.slices_by_size(texts):
                words = split_words(texts[chunk])
                _, doc_indices, *terms_and_counts = _term_counts(
                    words, vocabulary_array
                )
                offsets = np.searchsorted(doc_indices, np.arange(len(words.offsets)))
                fields = [
                    *(
                        arrays.to_list_array(values, offsets)
                        for values in terms_and_counts
                    ),
                    np.diff(words.offsets),
                ]
                yield pa.StructArray.from_arrays(fields, ["terms", "counts", "n_words"])

    return count_terms("text")


def _compute_idf(doc_vectors: DataFrame, n_terms: int) -> np.ndarray:
    """Return the smoothed IDF of each selected term, followed by 1 for the word-count feature."""
    doc_frequencies = np.zeros(n_terms)
    for term, count in (
        doc_vectors.select(F.explode("vector.terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term] = count
    return np.append(1 + np.log((1 + doc_vectors.count()) / (1 + doc_frequencies)), 1)


def _sample_examples(
    labelled_vectors: DataFrame, staging_dir: UniqueDirectory, limits: TrainingLimits
) -> DataFrame:
    """Sample distinct labelled vectors in hash order, up to the example and posting limits."""
    sort_cols = ["draw", "label"]
    distinct_examples = labelled_vectors.groupBy(*sort_cols, "vector").agg(
        F.min("doc_id").alias("doc_id")
    )
    sample = staging_dir.store(
        distinct_examples.orderBy(sort_cols).limit(limits.examples)
    )
    sizes = sorted(sample.select(*sort_cols, F.size("vector.terms")).collect())
    n_examples = int((np.cumsum([size for *_, size in sizes]) <= limits.postings).sum())
    parallelism = labelled_vectors.sparkSession.sparkContext.defaultParallelism
    return sample.orderBy(sort_cols).limit(n_examples).repartition(parallelism)


def _tfidf_vectors(
    vectors: pa.StructArray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert count vectors to L2-normalized TF-IDF, returned as terms, weights and offsets."""
    terms, counts, n_words = vectors.flatten()
    sizes = terms.value_lengths().to_numpy()
    ends = np.cumsum(sizes)[sizes > 0]
    terms = np.insert(terms.flatten().to_numpy(), ends, len(idf) - 1)
    counts = np.insert(counts.flatten().to_numpy(), ends, n_words.to_numpy()[sizes > 0])
    offsets = arrays.lengths_to_offsets(sizes + (sizes > 0))
    weights = (1 + np.log(counts)) * idf[terms]
    doc_indices = arrays.parent_indexes(offsets)
    return (
        terms,
        weights / np.sqrt(np.bincount(doc_indices, weights**2))[doc_indices],
        offsets,
    )


def _nearest_neighbours(examples: DataFrame, idf: np.ndarray, k: int) -> Column:
    """Return the ``k`` examples nearest to each row's ``vector``."""
    # Sort by most frequent term so similar examples share blocks, tightening the block-max bounds.
    top_term = F.array_max(F.arrays_zip("vector.counts", "vector.terms"))["terms"]
    table = examples.withColumn("commonest", top_term).toArrow()
    table = table.sort_by(
        [(name, "ascending") for name in ("commonest", "draw", "label")]
    )
    vectors = _tfidf_vectors(table["vector"].combine_chunks(), idf)
    metadata = (table[name].to_numpy() for name in ("doc_id", "label"))
    sc = examples.sparkSession.sparkContext
    model_broadcast = sc.broadcast(
        (vars(BlockMaxIndex.of(*vectors, len(idf))), *metadata)
    )

    @F.arrow_udf(_EVIDENCE_TYPE)
    def find_neighbours(batch: pa.Array) -> pa.Array:
        index_fields, doc_ids, labels = model_broadcast.value
        index = BlockMaxIndex(**index_fields)
        terms, weights, offsets = _tfidf_vectors(batch, idf)
        neighbour_indices = np.zeros((len(batch), k), np.int64)
        cosines = np.zeros((len(batch), k))
        for row in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            top_indices, scores = index.nearest(terms[row_slice], weights[row_slice], k)
            (
                neighbour_indices[row, : len(top_indices)],
                cosines[row, : len(top_indices)],
            ) = (top_indices, scores)
        is_match = cosines > 0
        fields = [
            doc_ids[neighbour_indices[is_match]],
            labels[neighbour_indices[is_match]],
            cosines[is_match],
        ]
        evidence = pa.StructArray.from_arrays(fields, ["doc_id", "label", "cosine"])
        return arrays.to_list_array(
            evidence, arrays.lengths_to_offsets(is_match.sum(axis=1))
        )

    return find_neighbours("vector")


def _weighted_vote(evidence: Column) -> Column:
    """Return the toxic fraction of the neighbours' total weight, smoothed by the prior."""

    def sum_weights(examples: Column) -> Column:
        return F.aggregate(examples["cosine"], F.lit(0.0), lambda acc, x: acc + x * x)

    toxic_neighbours = F.filter(evidence, lambda example: example["label"] == 1)
    return sum_weights(toxic_neighbours) / (sum_weights(evidence) + _PRIOR_VOTE)


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve to smoothed labels (Platt, 1999) and return its intercept and slope."""
    if not len(labels):
        return -np.inf, 0.0
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    features = np.column_stack([np.ones(len(votes)), votes])
    coefficients, ridge = np.zeros(2), 1e-3
    for _ in range(100):
        predictions = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T * (
            predictions * (1 - predictions)
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (targets - predictions) - ridge * coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
