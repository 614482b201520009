"""Test the predefined queries' schemas, and check their digests against values computed in Python."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from blotter.llm import queries
from blotter.llm.corpus import tokenizer_file
from tests.llm.support import assert_same, make_documents_df, random_text
from tests.support import assert_same_rows, get_dataset_dir

# Fake token, used only for testing.
SECRET = "é token=0123456789abcdef 10.0.0.1"
PASSAGE = random_text(1, 100)
ROWS = [(1, f"a{PASSAGE}b"), (2, f"c{PASSAGE}d"), (3, SECRET), (4, None)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    make_documents_df(spark, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    return corpus_dir


def sha256_hex(content: bytes | str) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def encode_documents(tokenizer_name: str, *suffix_ids: int) -> dict[int, np.ndarray]:
    encode = Tokenizer.from_file(tokenizer_file(tokenizer_name)).encode
    return {
        doc_id: np.array([*encode(text or "").ids, *suffix_ids], "<u4")
        for doc_id, text in ROWS
    }


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.near_copy_groups])
def test_query_matches_equivalent_sql(spark, query):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{get_dataset_dir('sf0.01')}/documents.parquet"
        ).create_view("documents")
        expected = pa.table(connection.sql(queries.equivalent_sql(query.__name__)))
    actual = query(spark, get_dataset_dir("sf0.01")).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_byte_pair_digests(spark, data_dir):
    tokens_by_doc = encode_documents("byte_bpe_50k.json")
    expected = [
        (
            n,
            len(tokens_by_doc[n]),
            sha256_hex(tokens_by_doc[n].tobytes()),
            sha256_hex(text or ""),
        )
        for n, text in ROWS
    ]
    assert_same(queries.byte_pair_round_trip(spark, data_dir).collect(), expected)


def test_piece_checksums(spark, data_dir):
    tokens_by_doc = encode_documents(queries.PACKING_TOKENIZER, queries.END_OF_DOCUMENT)
    pieces = queries.mixture_packing(spark, data_dir).drop("offset", "source").collect()
    assert_same(
        pieces,
        [
            (n, 0, len(tokens), zlib.crc32(tokens), len(tokens), 0)
            for n, tokens in tokens_by_doc.items()
        ],
    )


def test_quality_verdicts_are_consistent_with_rules(spark):
    verdicts = queries.quality_verdicts(spark, get_dataset_dir("sf0.01")).collect()
    assert all(
        row.kept == (not row.base_failed and not row.rejected_by) for row in verdicts
    )
    pass_rate, base_failure_rate = np.mean(
        [(row.kept, row.base_failed) for row in verdicts], axis=0
    )
    assert 0.7 < pass_rate < 1 - base_failure_rate


def test_byte_string_digests(spark, data_dir):
    num_bytes = len(PASSAGE.encode())
    expected = [
        (1, num_bytes + 2, num_bytes, 1, sha256_hex("ab")),
        (2, num_bytes + 2, num_bytes, 1, sha256_hex("cd")),
        (3, len(SECRET) + 1, 0, 0, sha256_hex(SECRET)),
        (4, 0, 0, 0, sha256_hex("")),
    ]
    assert_same(queries.repeated_byte_strings(spark, data_dir).collect(), expected)


def test_cleaned_lines(spark, data_dir):
    expected = [
        (1, 1, 0, ROWS[0][1]),
        (2, 1, 1, ""),
        (3, 1, 0, SECRET),
        (4, 0, 0, None),
    ]
    assert_same(queries.near_repeated_lines(spark, data_dir).collect(), expected)


def test_credential_spans(spark, data_dir):
    high_confidence_spans = "assign:2:24,hex:8:24"
    expected = [(n, 0, 0, 0, sha256_hex(""), "") for n in (1, 2, 4)]
    expected.append(
        (
            3,
            1,
            0,
            1,
            sha256_hex(high_confidence_spans),
            f"{high_confidence_spans},address:25:33",
        )
    )
    assert_same(queries.credential_spans(spark, data_dir).collect(), expected)
