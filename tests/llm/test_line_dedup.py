"""Test line deduplication and edit distance against brute-force pairwise Levenshtein distance."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import line_dedup
from blotter.llm.corpus import document_key
from blotter.llm.edit_distance import segment_keys, within_edit_distance
from blotter.llm.line_dedup import deduplicate_lines, remove_repeated_lines
from tests.llm.support import (
    assert_same,
    make_documents_df,
    edge_case_documents,
    random_text,
    words_of,
)
from tests.support import get_physical_plan


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if abs(len(a) - len(b)) > max_edits or a == b:
        return a == b
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
        if min(row) > max_edits:
            return False
    return row[-1] <= max_edits


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("edits", [0, 1, 3, 4])
def test_edit_distance_and_segment_keys_agree_with_reference(spark, edits):
    rng = random.Random(edits)
    original_texts = [
        "".join(rng.choices("ab😀é", k=rng.randrange(45))) for _ in range(1500)
    ]
    edited_texts = [
        apply_random_edits(text, rng, rng.randrange(edits + 5))
        for text in original_texts
    ]
    keys_a, keys_b = (segment_keys(F.col(name), edits, 4, F.lit(0)) for name in "ab")
    pairs_df = spark.createDataFrame(
        pa.table({"a": original_texts, "b": edited_texts})
    ).select(
        "a",
        "b",
        within_edit_distance(F.col("a"), F.col("b"), edits),
        F.arrays_overlap(F.slice(keys_a, 1, edits + 1), keys_b),
    )
    for original, edited, is_within_distance, shares_key in pairs_df.collect():
        assert is_within_distance == is_within_edit_distance(original, edited, edits)
        assert shares_key or not is_within_distance


@pytest.mark.parametrize("tile_lines", [512, 2])
def test_removed_lines_match_brute_force(spark, tile_lines):
    rng = random.Random(0)

    def generate_line() -> str:
        return rng.choice(
            [
                apply_random_edits(
                    random_text(rng.randrange(6), 8)[: rng.choice([32, 47])],
                    rng,
                    rng.randrange(6),
                ),
                f"This page was made from a template for visitor {rng.randrange(10**6)}, welcome.",
                f"Another template ends in a rather long number {rng.getrandbits(40):x}",
                f"{rng.randrange(999)} is one of two numbers in this line: {rng.randrange(999)}",
                rng.choice(
                    ["", " ", "short", "shorts", random_text(rng.randrange(10**6), 9)]
                ),
            ]
        )

    rows = [
        *edge_case_documents(),
        *((n % 70, "\n".join(generate_line() for _ in range(7))) for n in range(80)),
    ]
    docs_df = make_documents_df(spark, rows)
    ordered_df = docs_df.orderBy(F.asc_nulls_last("doc_id"), document_key()).select(
        "doc_id", "text"
    )
    seen_lines, expected_by_doc = set(), {}
    for doc_id, text in dict.fromkeys(map(tuple, ordered_df.collect())):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            is_near_duplicate = any(
                is_within_edit_distance(line, x, min(3, len(line) // 8))
                for x in seen_lines
            )
            if not (words_of(line) and (is_near_duplicate or line in seen_lines)):
                retained_lines.append(line)
            seen_lines.add(line)
        cleaned_text = None if text is None else "\n".join(retained_lines)
        expected_by_doc[doc_id, text] = (
            cleaned_text,
            None if cleaned_text is None else len(cleaned_text),
            len(lines),
            len(lines) - len(retained_lines),
        )

    result_df = remove_repeated_lines(docs_df, tile_lines=tile_lines)
    assert result_df.columns == [*docs_df.columns, "n_lines"]
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))
    actual = result_df.select(
        "doc_id", "text", "n_chars", "n_lines", "n_removed"
    ).collect()
    assert_same(actual, [(row[0], *expected_by_doc[row]) for row in rows])


def test_short_lines_allow_one_edit_per_eight_characters(spark):
    expected_removed = {
        "Copyright 2021 Example Corp.": False,
        "Copyright 2022 Example Corp.": True,
        "Page 1 of 20": False,
        "Page 2 of 20": True,
        "Page 3 of 21": False,
        "Subscribe to our weekly notes": False,
        "Subscribe to our weekly notes...": True,
        "Contact": False,
        "Contacts": True,
        "cat": False,
        "car": False,
    }
    result_df = remove_repeated_lines(
        make_documents_df(spark, list(enumerate(expected_removed)))
    ).orderBy("doc_id")
    assert (
        dict(zip(expected_removed, (row.n_removed == 1 for row in result_df.collect())))
        == expected_removed
    )


@pytest.mark.parametrize(("edits", "tile_lines"), [(3, 512), (3, 4), (5, 512)])
def test_lines_of_every_length_match_brute_force(spark, edits, tile_lines):
    rng = random.Random(edits)
    lines = [
        *(
            apply_random_edits(random_text(n, 20)[: n // 2], rng, k)
            for n in range(2, 96)
            for k in range(edits + 3)
        ),
        *(f"Page {rng.randrange(10**4)}" for _ in range(80)),
        *(f"Visitor number {rng.randrange(10**5)}" for _ in range(80)),
        *(
            f"{rng.randrange(10**4)} of our many pages, no {rng.randrange(10**4)}"
            for _ in range(80)
        ),
    ]
    rng.shuffle(lines)

    def should_remove(index: int, line: str) -> bool:
        max_edits = min(edits, len(line) // 8)
        return bool(words_of(line)) and any(
            is_within_edit_distance(line, x, max_edits) for x in lines[:index]
        )

    rows = list(enumerate(lines))
    result_df = remove_repeated_lines(
        make_documents_df(spark, rows), edits, tile_lines=tile_lines
    )
    expected = [(index, int(should_remove(index, line))) for index, line in rows]
    assert_same(result_df.select("doc_id", "n_removed").collect(), expected)


def test_dissimilar_lines_from_same_template_are_not_compared_pairwise(
    spark, monkeypatch
):
    rng = random.Random(0)
    original_fn = line_dedup._near_an_earlier_line
    max_bucket_sizes = []

    def record_max_bucket_size(entries_df, *args):
        max_bucket_sizes.append(
            entries_df.groupBy("key").count().agg(F.max("count")).first()[0]
        )
        return original_fn(entries_df, *args)

    monkeypatch.setattr(line_dedup, "_near_an_earlier_line", record_max_bucket_size)
    lines = [
        template.format(
            rng.randbytes(12).hex(), rng.randbytes(12).hex(), random_text(seed, 12)
        )
        for seed, template in enumerate(
            ["{0}{2}", "{0}{2}{1}", "{2}{0}{2}", "{0}{1}{0}{1}{2}"]
        )
        for _ in range(700)
    ]
    rows = list(enumerate(lines))
    assert (
        remove_repeated_lines(make_documents_df(spark, rows))
        .where("n_removed > 0")
        .isEmpty()
    )
    assert max_bucket_sizes[0] < 10


def test_drops_only_documents_with_all_words_removed(spark):
    rows = [
        (1, "one\ntwo"),
        (2, "two\n\none"),
        (3, "two\nthree"),
        (4, ""),
        (5, None),
        (None, "one"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = deduplicate_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, "one\ntwo", 7), (3, "three", 5), (4, "", 0), (5, None, None)]
    assert_same(deduplicated_df.select("doc_id", "text", "n_chars").collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
