import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_plan_text, collect_sorted_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from venueloom.llm import chosen_path, queries
from venueloom.llm.brute_force import ExactJaccardMeasure, link_groups
from venueloom.llm.components import connected_components
from venueloom.llm.jaccard_join import drop_near_duplicates, similarity_classes


def shingles(text):
    words = re.findall(r"\S+", text or "", re.ASCII)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def reference_similarity_classes(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    link_counts = Counter()
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update([a, b])
            if components[a] is not components[b]:
                for n in (merged := components[a] | components[b]):
                    components[n] = merged
    return Counter(
        (
            doc_id,
            min({rows[m][0] for m in components[n]} - {None}, default=None),
            link_counts[n],
        )
        for n, (doc_id, _) in enumerate(rows)
    )


def edited(text, seed, num_edits):
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_classes_and_link_counts_match_brute_force(spark):
    dense_cluster = [
        (100 + n, edited(generate_text("crowd", 120), n, n % 3)) for n in range(150)
    ]
    chain = [
        (300 + n, " ".join(generate_text("chain", 400).split()[6 * n :][:100]))
        for n in range(40)
    ]
    shared_prefix = [
        (400 + n, f"{generate_text('passage', 60)} {generate_text(n, 20)}")
        for n in range(60)
    ]
    short = [(500, "one"), (501, " one\n"), (502, "One"), (503, "one two"), (504, "")]
    rows = [
        *EDGE_CASE_ROWS,
        *dense_cluster,
        *chain,
        *shared_prefix,
        *short,
        (None, edited(LONG_TEXT, 0, 500)),
    ]
    classes_df = similarity_classes(
        documents(spark, rows), bucket_limit=8, tile_sets=32
    )
    assert Counter(collect_sorted_tuples(classes_df)) == reference_similarity_classes(
        rows
    )


def test_meets_recall_at_threshold_and_links_no_pairs_below_it(spark):
    lengths = {0: 54, 1: 44, 2: 54, 3: 43}
    rows = [(n, generate_text(n // 2, lengths[n % 4])) for n in range(1600)]
    link_counts = dict(
        collect_sorted_tuples(
            similarity_classes(documents(spark, rows)), "doc_id", "n_links"
        )
    )
    assert sum(link_counts[n] for n in range(0, 1600, 4)) >= 0.98 * 400
    assert sum(link_counts[n] for n in range(2, 1600, 4)) == 0


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark):
    rows = [(n, edited(generate_text("crowd", 200), n, 1)) for n in range(3000)]
    members_df = documents(spark, rows).selectExpr(
        "0L AS group", "3000L AS size", "doc_id AS set_id", "2L AS copies", "text"
    )
    links_df = link_groups(
        members_df, F.lit(30), ExactJaccardMeasure(5, Fraction(4, 5))
    )
    assert collect_sorted_tuples(links_df) == [(n, 0, 2 * 2999) for n in range(3000)]


def test_higher_recall_requires_more_runs():
    run_counts = [
        chosen_path.plan_runs(0.8, recall)[0] for recall in (0.5, 0.9, 0.99, 0.9999)
    ]
    assert run_counts == sorted(set(run_counts))
    with pytest.raises(ValueError, match="recall"):
        chosen_path.plan_runs(0.8, 1)


def test_keeps_exactly_one_row_per_class(spark):
    duplicates = [
        (7, edited(generate_text("repeated row", 60), 0, 1)),
        (None, generate_text("no id", 60)),
        (8, "one"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, EDGE_CASE_ROWS + duplicates))
    assert_same_rows(deduped_df, documents(spark, dict.fromkeys(EDGE_CASE_ROWS)))
    assert "ReusedExchange" in get_plan_text(deduped_df)


def test_empty_input_returns_no_classes(spark):
    assert collect_sorted_tuples(similarity_classes(documents(spark, []))) == []


def test_long_path_with_permuted_nodes_forms_one_component(spark):
    endpoints = [(F.col("id") + step) * 37 % 101 for step in (0, 1)]
    edges_df = spark.range(100).select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("lower")
    )
    assert collect_sorted_tuples(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 101)
    ]


def test_sample_classes_match_brute_force(spark, sample, sample_texts):
    classes = collect_sorted_tuples(queries.near_duplicate_classes(spark, sample))
    assert Counter(classes) == reference_similarity_classes(list(sample_texts.items()))
