"""Test MinHash similarity estimates against the exact Jaccard similarity of the shingles."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm.fingerprints import MinHash, as_hex, fingerprint_documents
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    random_text,
    words_of,
)
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(512, 1), MinHash(128, 16)], ids=str
)
def test_similarity_estimate_is_unbiased_for_sparse_and_full_bins(spark, minhash):
    cases = [
        (size, overlap)
        for size in (4, 40, 1200)
        for overlap in (0, size // 2, size * 3 // 4, size)
    ]
    pairs = []
    for size, overlap in cases:
        for seed in range(25):
            words = random_text(seed, 2 * size + 4).split()
            a, b = (
                " ".join(words[start : start + size + 4])
                for start in (0, size - overlap)
            )
            pairs.append({"a": a, "b": b})
    pairs_df = spark.createDataFrame(pa.Table.from_pylist(pairs)).repartition(3)
    pairs_df = pairs_df.select(
        "a", "b", *(minhash.fingerprint(F.col(name)).alias(2 * name) for name in "ab")
    )
    actual = pairs_df.select(
        "a", "b", minhash.likeness(F.col("aa"), F.col("bb"))
    ).collect()
    similarities = {(a, b): value for a, b, value in actual}
    estimates = np.reshape(
        [similarities[pair["a"], pair["b"]] for pair in pairs], (len(cases), -1)
    )
    errors = estimates - np.array(
        [[overlap / (2 * size - overlap)] for size, overlap in cases]
    )
    assert np.abs(errors.mean(axis=1)).max() < 0.035 and np.abs(errors).max() < 0.25


def test_fingerprints_match_only_for_equal_normalized_text(spark):
    rows = [
        *edge_case_documents(),
        (1, "Two  Words"),
        (2, "two\nwords"),
        (3, "words two"),
    ]
    result_df = fingerprint_documents(make_documents_df(spark, rows))
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))
    actual = result_df.select("text", as_hex(F.col("fingerprint"))).collect()
    pairs = {
        (" ".join(words_of(text)).lower(), fingerprint) for text, fingerprint in actual
    }
    assert len(actual) == len(rows) and {
        len(fingerprint) for _, fingerprint in pairs
    } == {256}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


def test_rejects_bin_count_that_cannot_be_bit_packed():
    with pytest.raises(ValueError):
        MinHash(bins=100)
