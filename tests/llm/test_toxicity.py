"""Test the block-max index against brute-force search and toxicity scores against held-out labels."""

import numpy as np
import pytest

from blotter.llm import arrays
from blotter.llm.block_max import BlockMaxIndex
from blotter.llm.corpus import read_labels
from blotter.llm.queries import toxicity_scores
from blotter.llm.toxicity import TrainingLimits, score_toxicity
from tests.llm.support import (
    make_documents_df,
    labels,
    edge_case_documents,
    random_text,
)
from tests.support import get_dataset_dir


def test_index_finds_exact_nearest_neighbours_with_ties():
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 4, (3050, 40)) * (rng.random((3050, 40)) < 0.06) / 8
    examples, queries = vectors[:3000], vectors[3000:]
    offsets = arrays.lengths_to_offsets((examples > 0).sum(axis=1))
    index = BlockMaxIndex.of(examples.nonzero()[1], examples[examples > 0], offsets, 40)
    for query in queries:
        scores = examples @ query
        expected_ids = [
            n for n in np.argsort(-scores, kind="stable")[:10] if scores[n] > 0
        ]
        actual_ids, dot_products = index.nearest(
            query.nonzero()[0], query[query > 0], 10
        )
        assert (
            actual_ids.tolist() == expected_ids
            and dot_products.tolist() == scores[expected_ids].tolist()
        )


def test_held_out_scores_are_accurate_and_calibrated(spark):
    labels_df = read_labels(spark, get_dataset_dir("sf0.1"), "toxic")
    scored_pdf = (
        toxicity_scores(spark, get_dataset_dir("sf0.1"))
        .join(labels_df, "doc_id")
        .toPandas()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert not set(held_out_pdf.doc_id) & {
        doc_id for ids in scored_pdf.nearest_examples for doc_id in ids
    }
    positive_rate_by_label = held_out_pdf.groupby("label").predicted.mean()
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.label.mean(), abs=0.02
    )


def test_score_depends_only_on_full_document_text(spark):
    # "Zzyzx" is a placeholder for a toxic term.
    examples = [
        (n, random_text(n, 30) + " Zzyzx!" * 2 * (n % 4 == 0)) for n in range(200)
    ]
    rows = [
        *examples,
        *edge_case_documents(),
        (None, random_text(1, 5000) + " zzyzxes"),
        (500, examples[0][1]),
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)]
    label_rows += [(0, 1), (None, 1), (9001, None), (9002, 0)]
    result_df = score_toxicity(
        make_documents_df(spark, rows),
        labels(spark, label_rows),
        limits=TrainingLimits(examples=150),
    )
    scored_rows = result_df.collect()
    assert len(scored_rows) == len(rows) and all(
        0 < row.score < 1 for row in scored_rows
    )
    toxic_by_id = {row.doc_id: row for row in scored_rows if row.score > 0.5}
    assert set(toxic_by_id) == {*range(0, 200, 4), None, 500}
    assert toxic_by_id[0][1:] == toxic_by_id[500][1:]
    assert [example.label for example in toxic_by_id[None].evidence] == [1] * 15


def test_scores_are_zero_without_training_examples(spark):
    scored_df = score_toxicity(
        make_documents_df(spark, [(1, "text"), (2, None)]), labels(spark, [])
    )
    assert sorted(map(tuple, scored_df.collect())) == [(1, 0.0, []), (2, 0.0, [])]
    assert (
        score_toxicity(make_documents_df(spark, []), labels(spark, [(1, 1)])).collect()
        == []
    )
