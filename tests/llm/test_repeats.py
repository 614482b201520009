"""Test both substring deduplication methods and their components against brute-force references."""

import random
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import arrays
from blotter.llm.blocks import BlockedCorpus
from blotter.llm.count_min import CountMinSketch, estimate_block_counts
from blotter.llm.prefix_free import PrefixFreeParse, rolling_hashes, suffix_order
from blotter.llm.repeated_bytes import remove_repeated_bytes
from blotter.llm.repeated_windows import remove_repeated_windows
from blotter.llm.words import split_words, word_hashes
from blotter.storage import UniqueDirectory
from tests.llm.support import (
    assert_same,
    make_documents_df,
    load_generated_documents,
    edge_case_documents,
    random_text,
    words_of,
)
from tests.support import get_physical_plan


def brute_force_remove_repeats(
    texts: Sequence[Sequence], width: int
) -> list[tuple[int, list, list]]:
    """Return the removed item count, removed spans and retained items for each text."""
    window_counts = Counter(
        text[pos : pos + width]
        for text in texts
        for pos in range(len(text) - width + 1)
    )
    results = []
    for text in texts:
        removal_mask, repeat_end = [], 0
        for pos in range(len(text)):
            repeat_end = (
                pos + width
                if window_counts[text[pos : pos + width]] > 1
                else repeat_end
            )
            removal_mask.append(pos < repeat_end)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = [
            item for item, is_removed in zip(text, removal_mask) if not is_removed
        ]
        results.append(
            (sum(removal_mask), [(run[0], run[-1] + 1) for run in runs], retained)
        )
    return results


def collect_as_tuples(df) -> list[tuple]:
    return [
        (*row[:3], [tuple(span) for span in row.spans], row[4]) for row in df.collect()
    ]


def test_word_windows_match_brute_force(spark):
    rows = [
        *load_generated_documents(),
        *edge_case_documents(),
        *(
            (
                1000 + n,
                f"{random_text(n, n)}\t{random_text(-1, 35)}\n{random_text(n + 50, 9)}",
            )
            for n in range(2, 30)
        ),
        *(
            (2000 + n, f"{random_text(n + 100, 40)} {random_text(77, 34)}")
            for n in range(3)
        ),
        (3000, random_text(300, 40) + " between " + random_text(300, 40)),
    ]
    texts = [tuple(words_of(text)) for _, text in rows]
    expected = [
        (doc_id, len(words), removed_count, spans, " ".join(retained))
        for (doc_id, _), words, (removed_count, spans, retained) in zip(
            rows, texts, brute_force_remove_repeats(texts, 35)
        )
    ]
    result_df = remove_repeated_windows(make_documents_df(spark, rows))
    assert get_physical_plan(result_df).count(") Exchange") == 1
    assert_same(collect_as_tuples(result_df), expected)


@pytest.mark.parametrize(("width", "crowded"), [(400, 2000), (50, 3)])
def test_byte_strings_match_brute_force(spark, width, crowded):
    passage = "".join(random.Random(1).choices("abcdefghij ", k=2 * width))
    rows = [
        *load_generated_documents()[:80],
        *edge_case_documents(),
        *(
            (
                1000 + n,
                random_text(n, n) + passage[: width - 3 + n] + random_text(n + 50, 9),
            )
            for n in range(40)
        ),
        *((2000 + n, f"{n}{passage[::-1][:width]}{n}") for n in range(2)),
        *((3000 + n, f"{n}{passage.upper()[: width - 1]}{n}") for n in range(2)),
        (4000, "y" * width),
        (4001, "z" * (width + 1)),
    ]
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (doc_id, len(data), removed_count, spans, bytes(retained))
        for (doc_id, _), data, (removed_count, spans, retained) in zip(
            rows, texts, brute_force_remove_repeats(texts, width)
        )
    ]
    assert_same(
        collect_as_tuples(
            remove_repeated_bytes(make_documents_df(spark, rows), width, crowded)
        ),
        expected,
    )


def test_detects_document_prefix_repeated_inside_another_document(spark):
    trigger = "Is the e"
    data, offsets = arrays.flat_bytes(pa.array([f" {trigger}".encode()]))
    assert PrefixFreeParse.of(rolling_hashes(data), offsets).starts.tolist() == [0, 1]

    rng, texts = random.Random(2), []
    for prefix in (trigger, ""):
        for length in (399, 400, 401, 900):
            passage = prefix + "".join(
                rng.choices("abcdefghij ", k=length - len(prefix))
            )
            texts += [passage, f"Title\n{passage}"]
    suffix = random_text(2, 100)
    texts += [trigger + suffix, "", trigger[1:] + suffix, trigger]
    encoded = [text.encode() for text in texts]
    expected = [
        (doc_id, len(encoded[doc_id]), removed_count, spans, bytes(retained))
        for doc_id, (removed_count, spans, retained) in enumerate(
            brute_force_remove_repeats(encoded, 400)
        )
    ]
    assert_same(
        collect_as_tuples(
            remove_repeated_bytes(make_documents_df(spark, list(enumerate(texts))))
        ),
        expected,
    )


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
@pytest.mark.parametrize(
    "rows", [[], [(1, None), (None, "")]], ids=["no rows", "no text"]
)
def test_removes_nothing_from_empty_corpus(spark, remove, rows):
    actual = collect_as_tuples(remove(make_documents_df(spark, rows)))
    assert_same([row[:4] for row in actual], [(doc_id, 0, 0, []) for doc_id, _ in rows])


@settings(deadline=None, max_examples=60)
@given(st.lists(st.lists(st.integers(0, 5), max_size=12), min_size=1, max_size=5))
def test_suffix_order_matches_naive_sort(fragment_indices):
    fragments = [
        b"\x00" * 11,
        b"\xff",
        b"ab" * 20,
        *(random_text(n, 12).encode() for n in range(3)),
    ]
    texts = [b"".join(fragments[n] for n in indices) for indices in fragment_indices]
    suffixes = [text[pos:] for text in texts for pos in range(len(text))]
    data, offsets = arrays.flat_bytes(pa.array(texts, pa.binary()))
    order = suffix_order(data, offsets, np.arange(len(data)))
    assert [suffixes[pos] for pos in order] == sorted(suffixes)


def test_count_min_sketch_never_underestimates_and_rarely_overestimates(spark):
    rows = [(n, random_text(n, 3_000) + " common" * 9_000) for n in range(9)]
    sketch = CountMinSketch.sized_for(100_000)

    def hash_words(block):
        return word_hashes(split_words(block.texts).values)[0]

    def estimate_word_counts(block, lookup_results):
        estimates = sketch.estimates(hash_words(block), lookup_results).astype(np.int64)
        return pa.table(
            {"word": split_words(block.texts).values, "estimate": estimates}
        )

    with UniqueDirectory(spark, "sketch") as temp_dir:
        corpus = BlockedCorpus.store(make_documents_df(spark, rows), temp_dir)
        estimates_df = corpus.deliver(
            estimate_block_counts(sketch, corpus, hash_words),
            estimate_word_counts,
            "word string, estimate long",
        )
        estimates = estimates_df.distinct().collect()
    counts = Counter(word for _, text in rows for word in words_of(text))
    errors = [estimate - min(counts[word], 65_535) for word, estimate in estimates]
    assert len(errors) == len(counts) and min(errors) == 0 and np.mean(errors) < 0.01
