import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import get_plan_text, collect_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, generate_text
from venueloom.llm import decision_list, queries
from venueloom.llm.decision_list import Condition, Rule
from venueloom.llm.quality_classifier import score_quality, extract_host_and_path
from venueloom.llm.quality_rules import evaluate_quality
from venueloom.llm.text_statistics import (
    COUNT_COLUMNS,
    WORD_PATTERN,
    compute_text_statistics,
)


def reference_text_counts(text):
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = split_words(text or "")
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_and_base_rules_match_reference(spark):
    rng = Random(1)
    fragments = ["a", "b", "é#", "<🎉>", " ", " ", "\n", "\r\n", "\t"]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ]
    rows += [(300, generate_text(1, 49)), (301, generate_text(1, 50))]
    rows += [
        (302 + extra, generate_text(2, 50 - extra) + " x" * (50 + extra))
        for extra in (0, 1)
    ]
    expected = Counter()
    for doc_id, text in rows:
        counts = reference_text_counts(text)
        base_failed = counts[0] < 50 or 2 * counts[-1] > counts[0]
        expected[doc_id, *counts, base_failed, not base_failed] += 1
    evaluated_df = evaluate_quality(
        documents(spark, rows), labels(spark, "quality", [(4, None), (None, 0)])
    )
    assert (
        Counter(
            collect_sorted_tuples(
                evaluated_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
            )
        )
        == expected
    )


def test_text_statistics_plan_has_no_python_udf_or_shuffle(spark, sample):
    plan = get_plan_text(
        compute_text_statistics(
            queries.read_table(spark, sample, "documents"), "doc_id"
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count(f"{WORD_PATTERN}, 0)") == plan.count("sort_array") == 1


def test_sequential_covering_recovers_rules_from_noisy_labels():
    rng = np.random.default_rng(3)

    def generate_dataset():
        features = dict(zip("xyz", rng.random((3, 4000))))
        return features, (features["x"] > 0.8) | (
            (features["y"] <= 0.3) & (features["z"] > 0.6)
        )

    (train_features, train_labels), (test_features, test_labels) = (
        generate_dataset(),
        generate_dataset(),
    )
    rules = decision_list.learn_decision_list(
        train_features, train_labels ^ (rng.random(4000) < 0.03)
    )
    assert len(rules) <= 4
    assert (
        np.mean(
            np.any([rule.covers(test_features) for rule in rules], axis=0)
            == test_labels
        )
        > 0.98
    )


def test_constant_features_produce_no_rules():
    assert (
        decision_list.learn_decision_list({"x": np.ones(30)}, np.arange(30) % 2 == 0)
        == []
    )


def test_first_match_returns_first_matching_rule(spark):
    rules = [
        Rule((Condition("id", True, 1.0), Condition("id", False, 2.0))),
        Rule((Condition("id", True, 0.0),)),
    ]
    assert collect_sorted_tuples(
        spark.range(3).select("id", decision_list.first_match(rules).alias("r"))
    ) == [
        (0, None),
        (1, "id > 0.0"),
        (2, "id > 1.0 AND id <= 2.0"),
    ]


def test_learned_rules_generalize_to_held_out_documents(spark, sample, sample_labels):
    docs, labels_df = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    is_correct = [
        row["kept"] == sample_labels[row["doc_id"]]["quality"]
        for row in collect_rows(
            evaluate_quality(docs, labels_df.where("doc_id % 3 > 0"))
        )
        if row["doc_id"] in sample_labels
        and row["doc_id"] % 3 == 0
        and not row["base_failed"]
    ]
    assert np.mean(is_correct) >= 0.97


def test_rules_report_includes_counts_for_every_document(spark, sample, sample_texts):
    actual = collect_sorted_tuples(
        queries.quality_verdicts(spark, sample), "doc_id", *COUNT_COLUMNS
    )
    assert actual == sorted(
        (doc_id, *reference_text_counts(text)) for doc_id, text in sample_texts.items()
    )


def test_classifier_accuracy_on_held_out_documents(spark, sample, sample_labels):
    is_correct = [
        row["kept"] == sample_labels[row["doc_id"]]["quality"]
        for row in collect_rows(queries.quality_scores(spark, sample))
        if row["held_out"] and row["doc_id"] in sample_labels
    ]
    assert np.mean(is_correct) >= 0.95


def test_identical_texts_are_scored_by_site_with_shrinkage_for_sparse_sites(spark):
    label_counts_by_site = {
        "good.example/a": (95, 5),
        "bad.example/a": (5, 95),
        "small.example/a": (0, 2),
        "mixed.example/news": (48, 2),
        "mixed.example/spam": (2, 48),
        "new.example/a": (0, 0),
    }
    pages = [
        (f"https://WWW.{site}/page?x=1", label)
        for site, (num_good, num_bad) in label_counts_by_site.items()
        for label in [None] + [1] * num_good + [0] * num_bad
    ] + [("not a url", None)]
    docs = documents(
        spark, [(n, "same text", url) for n, (url, _) in enumerate(pages)], "url"
    )
    labels_df = labels(
        spark, "quality", [(n, label) for n, (_, label) in enumerate(pages)]
    )
    scores = dict(
        collect_sorted_tuples(
            score_quality(docs, labels_df, *extract_host_and_path("url")),
            "doc_id",
            "score",
        )
    )
    (
        good_score,
        bad_score,
        sparse_score,
        news_score,
        spam_score,
        unseen_score,
        malformed_score,
    ) = (scores[n] for n, (_, label) in enumerate(pages) if label is None)
    assert min(good_score, news_score) > 0.9 and max(bad_score, spam_score) < 0.1
    assert bad_score < sparse_score < unseen_score
    assert (
        unseen_score == pytest.approx(malformed_score) == pytest.approx(0.5, abs=0.02)
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_score_defaults_to_one_half_without_valid_labels(spark, rows):
    docs = documents(spark, rows)
    conflicting_labels_df = labels(spark, "quality", [(4, 0), (4, 1)])
    scored_df = score_quality(
        docs, conflicting_labels_df, F.col("host"), F.lit(None).cast("string")
    )
    assert collect_sorted_tuples(scored_df, "score", "kept") == [(0.5, True)] * len(
        rows
    )
    assert evaluate_quality(docs, conflicting_labels_df).count() == len(rows)
