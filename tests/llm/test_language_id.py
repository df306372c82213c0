import zlib
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.helpers import collect_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from venueloom.llm import language_id, queries


def generate_synthetic_text(language, seed, num_words=40):
    """Generate text in a synthetic language, using its own syllables over a shared alphabet."""
    language_rng = Random(language)
    text_rng = Random(seed)
    syllables = ["".join(language_rng.choices("aeioukmnrstжλ", k=3)) for _ in range(25)]
    return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_synthetic_text(f"l{n % 9}", n), f"l{n % 9}") for n in range(180)
    ]
    invalid_rows = [(1, None, "l0"), (2, "123", "digits"), (3, "no language", None)]
    return language_id.fit(documents(spark, rows + invalid_rows, "lang"))


@pytest.mark.parametrize("count", [2, 3, 4, 6, 7, 9, 100])
def test_codeword_pairs_differ_in_more_than_half_of_bits(count):
    codewords = language_id.build_codewords(count)
    assert all(np.mean(a != b) > 0.5 for a, b in combinations(codewords, 2))
    assert np.all(np.abs(codewords.sum(axis=0)) < count)


def test_predictions_tolerate_two_flipped_bits(spark, model):
    rows = [
        (n, generate_synthetic_text(f"l{n % 9}", -n), f"l{n % 9}")
        for n in range(1000, 1090)
    ]
    sign_flips = np.where(np.arange(model.weights.shape[1]) < 2, -1, 1)
    for variant in (model, replace(model, weights=model.weights * sign_flips)):
        predictions = collect_sorted_tuples(
            variant.predict(documents(spark, rows, "lang")), "lang", "lang_pred"
        )
        assert all(expected == predicted for expected, predicted in predictions)


def test_predict_uses_full_text_and_handles_edge_cases(spark, model):
    mixed_language_text = f"{generate_synthetic_text('l1', 0, 100)} {generate_synthetic_text('l2', 0, 30_000)}"
    rows = [*EDGE_CASE_ROWS, (10, mixed_language_text), (11, "12 … 🎉")]
    predictions = collect_rows(model.predict(documents(spark, rows)))
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (model.languages if has_letter else ["und"])
        assert (
            0 < row["score"] <= 1
            if has_letter
            else row["score"] == 0 and row["ambiguous"]
        )
        assert row["doc_id"] != 10 or (row["lang_pred"], row["ambiguous"]) == (
            "l2",
            False,
        )


@pytest.mark.parametrize(
    ("learned", "answer"),
    [([], ("und", 0, True)), (["b"], ("b", 1, False)), (["b", "a"], ("a", 0.5, True))],
)
def test_predict_with_zero_one_or_tied_languages(spark, learned, answer):
    train_df = documents(
        spark, [(1, "the same words", language) for language in learned], "lang"
    )
    fitted_model = language_id.fit(train_df)
    test_df = documents(spark, [(1, "words")])
    assert collect_sorted_tuples(
        fitted_model.predict(test_df), "lang_pred", "score", "ambiguous"
    ) == [answer]
    assert collect_sorted_tuples(
        fitted_model.predict(documents(spark, [(1, None)])), "lang_pred"
    ) == [("und",)]
    assert len(collect_rows(fitted_model.predict(train_df))) == len(learned)


def test_accuracy_on_held_out_documents(spark, sample):
    docs = queries.read_table(spark, sample, "documents").select("doc_id", "lang")
    rows = collect_rows(queries.predicted_languages(spark, sample).join(docs, "doc_id"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row["lang"] == row["lang_pred"] for row in rows if row["held_out"]])
        >= 0.98
    )
