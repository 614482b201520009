"""Test byte-pair encoding against tiktoken and check that decoding round-trips exactly."""

import base64
import random
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from blotter.llm.byte_pairs import SPLIT_PATTERN, decode_tokens, encode_texts
from blotter.llm.corpus import tokenizer_file
from tests.llm.support import (
    assert_same,
    make_documents_df,
    load_generated_documents,
    edge_case_documents,
)
from tests.support import get_physical_plan

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


@pytest.mark.parametrize("name", [BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    path, rng = tokenizer_file(name), random.Random(0)
    alphabet = [*"  \n\t\x1c\x85  aab..-=0é'sß日😀՘\U00011de0", "'ll", "<|endoftext|>"]
    runs = [
        "".join(rng.choice(alphabet) * rng.randrange(70) for _ in range(5))
        for _ in range(99)
    ]
    rows = [
        *load_generated_documents(),
        *edge_case_documents(),
        *((n, "".join(rng.choices(alphabet, k=n % 30))) for n in range(1500)),
        *enumerate(runs),
        *(
            (0, "".join(rng.choices(chars, k=9_000)))
            for chars in (ascii_lowercase, "ab", "日本語", "-=")
        ),
        (0, "a" * 300_001),
        (0, " " + "a" * 9_000),
    ]
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (
            doc_id,
            np.array(reference_encoding.encode_ordinary(text), "<u4").tobytes(),
            text.encode(),
        )
        for doc_id, text in texts
    ]
    result_df = encode_texts(make_documents_df(spark, rows), path, round_trip=True)
    assert_same(result_df.select("doc_id", "token_ids", "decoded").collect(), expected)


def test_decodes_stored_token_ids_and_raises_on_unknown_ids(spark):
    path = tokenizer_file(BPE_RANKS_FILE)
    encoded_df = encode_texts(
        spark.range(1).select(F.lit("Grüß dich!").alias("text")), path
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    input_df = encoded_df.union(spark.sql("SELECT NULL, NULL")).coalesce(1)
    decoded = [row.decoded for row in decode_tokens(input_df, path).collect()]
    assert decoded == ["Grüß dich!".encode(), b""]
    with pytest.raises(Exception, match="unknown token id"):
        decode_tokens(spark.sql("SELECT X'FFFFFF00' AS token_ids"), path).collect()


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_texts(
            make_documents_df(spark, []), tokenizer_file(BPE_RANKS_FILE)
        ).collect()
        == []
    )
