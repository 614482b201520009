"""Test that sequence packing is lossless and matches a reference deficit round-robin scheduler."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm.corpus import tokenizer_file
from blotter.llm.packing import assemble_sequences, pack_documents
from blotter.llm.round_robin import PARTS, RoundRobin
from tests.llm.support import (
    assert_same,
    make_documents_df,
    load_generated_documents,
    edge_case_documents,
    random_text,
)

TOKENIZER_FILE = "word_bpe_49k.json"


@settings(deadline=None)
@given(
    st.integers(1, 20),
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 30)), min_size=1),
)
def test_output_positions_match_deficit_round_robin(window_size, queues):
    lengths, weights = zip(*queues[:5])
    scheduler = RoundRobin.sharing(window_size, lengths, weights)
    deficits = Counter()
    emitted_counts = Counter()
    stream = []
    while len(stream) < sum(lengths):
        for queue, length in enumerate(lengths):
            deficits[queue] += scheduler.quanta[queue]
            while deficits[queue] >= PARTS and emitted_counts[queue] < length:
                stream.append((queue, emitted_counts[queue]))
                emitted_counts[queue] += 1
                deficits[queue] -= PARTS
    positions = scheduler.output_place(*np.array(stream, np.int64).reshape(-1, 2).T)
    assert positions.tolist() == list(range(len(stream)))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packs_each_token_exactly_once_into_full_sequences(spark, name):
    special_chars_text = (
        "It'S Ünï, ÀB.c end... (x). É!? ÿ; á. <|endoftext|>. <|ENDOFTEXT|> ×, ,"
    )
    rows = [
        *load_generated_documents(),
        *edge_case_documents(),
        (7000, special_chars_text),
    ]
    sources = [("hot", "hot", None, f"rare {n}")[n % 4] for n in range(len(rows))]
    pieces_df = pack_documents(
        make_documents_df(spark, rows, sources),
        tokenizer_file(name),
        2,
        512,
        max_queues=5,
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(token_ids), pos, token) for pos, token in enumerate(token_ids)
        )

    actual, stream = Counter(), []
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        token_ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        assert divmod(len(stream), 512) == (piece.sequence_id, piece.offset)
        assert 0 < len(token_ids) == piece.length <= 512 - piece.offset
        actual.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(token_ids, piece.start)
        )
        stream += token_ids
    assert actual == expected

    sequences = (
        assemble_sequences(pieces_df, 512, pad_id=300).orderBy("sequence_id").collect()
    )
    padded = np.frombuffer(b"".join(row.token_ids for row in sequences), "<u4").tolist()
    assert padded == stream + [300] * (-len(stream) % 512)


def test_sequences_match_source_weights_regardless_of_partitioning(spark):
    weights = {"web": 0.7, "books": 0.299, "rare": 0.001}
    docs_df = make_documents_df(
        spark,
        [(n, random_text(n, 100)) for n in range(120)],
        [*weights, "unlisted"] * 30,
    )
    pieces, repartitioned_pieces = (
        pack_documents(df, tokenizer_file(TOKENIZER_FILE), 2, 128, weights).collect()
        for df in (docs_df, docs_df.repartition(2, "text"))
    )
    assert_same(pieces, repartitioned_pieces)
    counts_by_sequence = defaultdict(Counter)
    cumulative_counts = Counter()
    for piece in pieces:
        counts_by_sequence[piece.sequence_id][piece.source] += piece.length
    for sequence_id in range(80):
        cumulative_counts += counts_by_sequence[sequence_id]
        for source, weight in weights.items():
            assert abs(counts_by_sequence[sequence_id][source] - 128 * weight) < 4
            assert abs(cumulative_counts[source] - 128 * (sequence_id + 1) * weight) < 4
    assert set(counts_by_sequence[max(counts_by_sequence)]) == {"unlisted"}


def test_preserves_corpus_proportions_across_many_sources(spark):
    sources = [None, *(f"site {n}" for n in range(99))] * 2
    docs_df = make_documents_df(
        spark, [(n, random_text(n, 2 + n % 100)) for n in range(200)], sources
    )
    pieces, repartitioned_pieces = (
        pack_documents(df, tokenizer_file(TOKENIZER_FILE), 2, 1024).collect()
        for df in (docs_df, docs_df.repartition(2, "text"))
    )
    assert_same(pieces, repartitioned_pieces)
    counts_by_sequence = defaultdict(Counter)
    source_totals = Counter()
    cumulative_counts = Counter()
    for piece in pieces:
        counts_by_sequence[piece.sequence_id][piece.source] += piece.length
        source_totals[piece.source] += piece.length
    for sequence_id in range(source_totals.total() // 1024):
        assert counts_by_sequence[sequence_id].total() == 1024
        cumulative_counts += counts_by_sequence[sequence_id]
        for source, num_tokens in source_totals.items():
            quantum = 1024 * num_tokens / source_totals.total()
            # A sequence may end mid-round, which puts a source at most one quantum ahead.
            assert (
                abs(cumulative_counts[source] - (sequence_id + 1) * quantum)
                < quantum + 1
            )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), tokenizer_file(TOKENIZER_FILE), 2
        ).collect()
        == []
    )
