import re
from collections import Counter
from itertools import groupby
from random import Random

import pytest

from tests.helpers import (
    assert_same_rows,
    get_plan_text,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from venueloom.llm import queries
from venueloom.llm.substring_dedup import remove_repeated_passages


def reference_substring_dedup(rows, window):
    words_per_doc = [
        list(re.finditer(r"(\S+)\s*", text or "", re.ASCII)) for _, text in rows
    ]
    ngrams_per_doc = [
        [
            tuple(word[1] for word in doc_words[n : n + window])
            for n in range(len(doc_words) - window + 1)
        ]
        for doc_words in words_per_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, text), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        removed_indices = {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        removed_spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        if words:
            remaining_words = (
                word[0] for n, word in enumerate(words) if n not in removed_indices
            )
            text = text[: words[0].start()] + "".join(remaining_words)
        yield {
            "doc_id": doc_id,
            "text": text,
            "n_words": len(words),
            "n_removed": len(removed_indices),
            "removed": [
                {"start": span[0], "end": span[-1] + 1} for span in removed_spans
            ],
            "block": "extra",
        }


@pytest.mark.parametrize(("window", "fan_out"), [(1, 1000), (6, 1000), (6, 3)])
def test_substring_dedup_matches_brute_force(spark, window, fan_out):
    random = Random(window)
    tokens = [
        word + separator
        for word in ("a", "b", "é", "a\u00a0", "E")
        for separator in (" ", "\n", " \t")
    ]
    rows = EDGE_CASE_ROWS + [
        (n, " " * (n % 2) + "".join(random.choices(tokens, k=n))) for n in range(90)
    ]
    expected = list(reference_substring_dedup(rows, window))
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), window, 25_000, fan_out
    )
    assert_same_rows(deduplicated_df.select(*expected[0]), expected)


def test_removes_only_passages_of_at_least_window_length(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {generate_text('shared', 35) if n % 3 else generate_text('short', 34)} end{n}",
        )
        for n in range(300)
    ]
    removed_counts = collect_sorted_tuples(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "n_removed"
    )
    assert removed_counts == [(n, 35 if n % 3 else 0) for n in range(300)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_input_without_a_full_window_is_unchanged(spark, rows):
    assert (
        collect_sorted_tuples(
            remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_report_matches_reference_sql_and_reuses_exchange(spark, sample):
    report_df = queries.repeated_passages(spark, sample)
    assert_same_rows(
        report_df, run_sql(sample, queries.REPEATED_PASSAGES_SQL).to_pylist()
    )
    assert "ReusedExchange" in get_plan_text(report_df)
