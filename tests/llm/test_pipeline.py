"""Test the corpus pipeline end to end and each stage in isolation."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from blotter.llm.corpus import tokenizer_file
from blotter.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from blotter.llm.secrets import REDACTED
from tests.llm.support import (
    make_documents_df,
    labels,
    edge_case_documents,
    random_text,
)

FOOTER = "All of this text is made up and means nothing, page"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        *((n, random_text(n, 80)) for n in range(20)),
        *((n, random_text(n, 80).replace(" ", " ### ")) for n in range(20, 31)),
        *((n, f"{random_text(n, 80)}\n{FOOTER} {n}") for n in (40, 41)),
        (42, random_text(0, 80)),
        (43, random_text(1, 80) + " and some more"),
        # Fake password, used only for testing.
        (44, random_text(44, 80) + " password=made-up-password"),
        *[(45, random_text(45, 80))] * 2,
        (46, None),
        (47, "too short"),
        (None, random_text(48, 80)),
    ]
    make_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = labels(spark, [(n, int(n < 20)) for n in range(30)])
    labels_df.toDF("doc_id", "quality").write.parquet(f"{corpus_dir}/labels.parquet")
    return corpus_dir


def test_packed_tokens_reflect_every_stage(spark, data_dir):
    expected = {n: random_text(n, 80) for n in (*range(20), 41, 45)} | {
        40: f"{random_text(40, 80)}\n{FOOTER} 40",
        44: f"{random_text(44, 80)} {REDACTED}",
        None: random_text(48, 80),
    }
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    encode = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER)).encode
    assert tokens_by_doc == {
        n: [*encode(text).ids, END_OF_DOCUMENT] for n, text in expected.items()
    }


@pytest.mark.parametrize(
    "rows", [[], edge_case_documents()], ids=["no rows", "odd rows"]
)
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_clean_documents_and_schema(spark, data_dir, name, stage, rows):
    docs_df = make_documents_df(spark, rows)
    result_df = stage(spark, docs_df, data_dir)
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    retained_ids = {row.doc_id for row in result_df.collect()}
    assert retained_ids >= {9006, 9007, 9008, None} if rows else not retained_ids
