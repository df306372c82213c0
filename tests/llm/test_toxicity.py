"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, labels, generate_text
from venueloom.llm import queries, toxicity
from venueloom.llm.toxicity import ToxicityModel
from venueloom.llm.transducers import Arc, Transducer


def transduce(transducer, symbols):
    state, outputs, weight = 0, [], 1.0
    for symbol in symbols:
        state, output, arc_weight = transducer.arcs[state][symbol]
        outputs = [*outputs, output]
        weight = weight * arc_weight
    return outputs, weight


@given(st.lists(st.integers(0, 2), max_size=12))
def test_composition_matches_applying_transducers_sequentially(symbols):
    adder = Transducer.from_rule(
        0, lambda total, x: Arc((total + x) % 3, total, 2.0**x), 3
    )
    delay = Transducer.from_rule(
        1, lambda prev, x: Arc(x, prev, 0.5 if x == prev else 1.0), 3
    )
    intermediate, first_weight = transduce(adder, symbols)
    outputs, second_weight = transduce(delay, intermediate)
    assert transduce(adder.compose(delay), symbols) == (
        outputs,
        first_weight * second_weight,
    )


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an idiot", 1),
        ("You’re an IDIOT!", 2),
        ("You total idiot.", 3),
        ("You came late. An idiot drove.", 1),
        ("You are not an idiot.", 0.3),
        ("It is not late, idiot.", 1),
        ("Someone said you are an idiot.", 0.5),
        ("Someone wrote: “Go away. You idiot.” Moron.", 1.5),
        ("Someone said nothing. You idiot.", 2),
        ('Someone said "wait\nyou idiot', 2),
        ("I will kill you.", 2),
        ("I will never hurt you.", 0.3),
        ("Smoking can kill you.", 0.8),
        ("I will kill the process.", 0),
        ("An idiotic plan", 0),
        ("Du bist ein Vollidiot.", 2),
    ],
)
def test_weight_depends_on_clause_structure(text, weight):
    assert ToxicityModel().score_texts(pa.array([text]))["weight"] == pytest.approx(
        [weight]
    )


def test_edge_cases_score_zero_and_long_text_does_not_dilute_score(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} You idiot.")])
    scores = Counter(
        collect_sorted_tuples(ToxicityModel().score(docs_df), "doc_id", "score")
    )
    assert scores == Counter(
        [*((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS), (9, 2 / 3)]
    )
    assert_same_rows(
        toxicity.drop_toxic(docs_df, ToxicityModel()), documents(spark, EDGE_CASE_ROWS)
    )


def test_toxicity_threshold_is_inclusive(spark):
    assert toxicity.drop_toxic(
        documents(spark, [(1, "idiot")]), ToxicityModel()
    ).isEmpty()


def test_fit_learns_insults_and_stems_but_not_cooccurring_words(spark):
    toxic_template = "zorp blick snarv grumbl{} today"
    rows = [
        (n, f"{generate_text(n, 30, 300)} today {toxic_template.format(n) * (n < 20)}")
        for n in range(200)
    ]
    rows += [(n, f"{toxic_template.format(n)} bystander") for n in range(200, 204)]
    label_rows = [(n, int(not 20 <= n < 200)) for n, _ in rows] + [
        (30, 1),
        (31, None),
        (None, 1),
    ]
    model = toxicity.fit(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, "toxic", label_rows)
    )
    scores = model.score_texts(
        pa.array(["You zorp!", "you grumblish one", "you bystander today"])
    )
    assert list(scores["score"] >= 0.5) == [True, True, False]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_fit_without_both_classes_returns_default_model(spark, rows):
    docs_df = documents(spark, rows)
    model = toxicity.fit(docs_df, labels(spark, "toxic", [(4, 0)]))
    assert model == ToxicityModel() and len(collect_rows(model.score(docs_df))) == len(
        rows
    )


def test_held_out_set_has_high_recall_and_few_false_positives(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    rows = collect_rows(
        queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row["toxic"], row["predicted"]) for row in rows if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
