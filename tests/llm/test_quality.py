"""Test quality metrics against plain Python, and learned rules against synthetic and held-out labels."""

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from blotter.llm.corpus import read_documents, read_labels
from blotter.llm.decision_lists import Threshold, first_match, learn_rules
from blotter.llm.quality import evaluate_quality, filter_by_quality, learn_quality_rules
from tests.llm.support import (
    assert_same,
    make_documents_df,
    load_generated_documents,
    labels,
    edge_case_documents,
    random_text,
    words_of,
)
from tests.support import get_dataset_dir


def brute_force_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    num_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_counts_and_base_rules_match_brute_force(spark):
    boundary_texts = [
        "a b",
        "a b",
        "a b c",
        "a b c",
        "a a a a",
        "x\n \nx\n \nx \n",
        random_text(1, 49),
        random_text(1, 50),
    ]
    half_repeated_texts = [
        f"{random_text(2, 15)} {random_text(3, gap)} {random_text(2, 15)}"
        for gap in (29, 30)
    ]
    rows = [
        *load_generated_documents(),
        *edge_case_documents(),
        *enumerate(boundary_texts + half_repeated_texts),
    ]
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_df = evaluate_quality(make_documents_df(spark, rows), [])
    actual_df = result_df.select(
        "doc_id", *(f"counts.{name}" for name in metric_names), ~F.col("kept")
    )
    assert_same(
        actual_df.collect(),
        [(doc_id, *brute_force_quality_metrics(text)) for doc_id, text in rows],
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(rng.random((4000, 4)), columns=list("abcd"))
    true_labels = (
        (examples.a > 0.6) & (examples.b <= 0.4) | (examples.c > 0.9)
    ).to_numpy()
    rules = learn_rules(examples, true_labels ^ (rng.random(4000) < 0.02))
    assert {
        frozenset(condition.statistic for condition in rule) for rule in rules[:2]
    } == {
        frozenset("ab"),
        frozenset("c"),
    }
    predictions_df = spark.createDataFrame(examples).select(
        first_match(rules, F.struct("*")).isNotNull()
    )
    assert (predictions_df.toPandas().iloc[:, 0] == true_labels).mean() > 0.99


def test_learned_rules_agree_with_held_out_labels(spark):
    docs_df = read_documents(spark, get_dataset_dir("sf0.1"))
    labels_df = read_labels(spark, get_dataset_dir("sf0.1"), "quality")
    rules = learn_quality_rules(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=1500
    )
    evaluated_df = evaluate_quality(
        docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), rules
    )
    pass_rates_df = (
        evaluated_df.where("NOT base_failed")
        .groupBy("label")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert len(rules) < 8 and pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_filtering_keeps_full_rows_and_reports_first_matching_rule(spark):
    rules = [
        (Threshold("digit_share", True, 0.1),),
        (Threshold("digit_share", True, 0.0),),
    ]
    texts = [
        random_text(1, 60),
        random_text(1, 60) + " 7",
        random_text(1, 60) + "7" * 99,
        None,
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    reasons = (
        evaluate_quality(docs_df, rules)
        .orderBy("doc_id")
        .select("rejected_by")
        .collect()
    )
    assert [row[0] for row in reasons] == [
        None,
        "digit_share > 0",
        "digit_share > 0.1",
        None,
    ]
    assert (
        filter_by_quality(docs_df, rules).collect()
        == docs_df.where("doc_id = 0").collect()
    )


def test_learns_no_rules_without_examples_of_both_classes(spark):
    labels_df = labels(
        spark, [(9007, 1), (9007, 1), (9008, None), (None, 0), (9001, 0)]
    )
    assert (
        learn_quality_rules(make_documents_df(spark, edge_case_documents()), labels_df)
        == []
    )
    assert learn_quality_rules(make_documents_df(spark, []), labels(spark, [])) == []
    assert evaluate_quality(make_documents_df(spark, []), []).collect() == []
