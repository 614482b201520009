"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from blotter.llm import arrays
from blotter.llm.count_tree import Box, CountVectors
from blotter.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    assert_same,
    make_documents_df,
    load_generated_documents,
    edge_case_documents,
    random_text,
    unmerged_partitions,
    words_of,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard_join(rows, threshold_percent, shingle_size):
    shingle_sets = []
    for _, text in rows:
        words = tuple(words_of((text or "").translate(ASCII_LOWERCASE_TABLE)))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append({words[start : start + shingle_size] for start in starts})
    groups = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap):
            link_counts.update((i, j))
            merged = groups[i] | groups[j]
            for n in merged:
                groups[n] = merged
    member_ids = [
        [rows[n][0] for n in group if rows[n][0] is not None] for group in groups
    ]
    return [
        (doc_id, len(shingle_sets[n]), min(member_ids[n], default=None), link_counts[n])
        for n, (doc_id, _) in enumerate(rows)
    ]


def apply_word_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("percent", "width", "page_size"), [(75, 5, 400), (75, 5, 3), (50, 2, 8)]
)
def test_groups_and_link_counts_match_brute_force(spark, percent, width, page_size):
    chain_words = random_text(1, 400).split()
    boundary_words = random_text(2, 44).split()
    rows = [
        *load_generated_documents(),
        *edge_case_documents(),
        *(
            (1000 + n, apply_word_edits(random_text(3, 100), n, n % 5 + 1))
            for n in range(120)
        ),
        *((2000 - n, " ".join(chain_words[7 * n : 7 * n + 60])) for n in range(45)),
        (3000, " ".join(boundary_words)),
        (3001, " ".join(boundary_words[:34])),
        (3002, " ".join(boundary_words[11:])),
        *[(3003, " ".join(boundary_words))] * 3,
        *enumerate(
            ["Two words", "two\n WORDS ", "two words more", "É", "é"], start=4000
        ),
    ]
    docs_df = make_documents_df(spark, rows)
    with unmerged_partitions(spark):
        result_df = group_near_duplicates(
            docs_df, percent / 100, width, page_size, count_links=True
        )
    assert_same(result_df.collect(), brute_force_jaccard_join(rows, percent, width))


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = random_text(1, 200)
    rows = [
        *edge_case_documents(),
        (7, text),
        (3, apply_word_edits(text, 0, 1)),
        (None, text),
        (7, text),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [*dict.fromkeys(edge_case_documents()), rows[-3]]
    assert_same(deduplicated_df.select("doc_id", "text").collect(), expected)


def test_empty_input_returns_no_groups(spark):
    assert (
        group_near_duplicates(make_documents_df(spark, []), count_links=True).collect()
        == []
    )


def test_count_tree_keeps_all_similar_pairs_and_prunes_the_rest():
    shingle_hashes = np.random.default_rng(0).integers(0, 2**64, (200, 40), np.uint64)
    shingle_hashes[100:, :36] = shingle_hashes[:100, :36]
    sizes = np.full(200, 40)
    vectors = CountVectors.of(
        shingle_hashes.ravel(), arrays.lengths_to_offsets(sizes), sizes
    )
    candidates = Box.around(np.arange(100), vectors).candidates(
        np.arange(100, 200), vectors, Fraction(3, 4)
    )
    assert {pair for leaf in candidates for pair in zip(*leaf)} == {
        (n + 100, n) for n in range(100)
    }
