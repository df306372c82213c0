import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted_tuples
from venueloom.llm import batches, words
from venueloom.llm.secret_scan import redact_secrets

TEXTS = st.lists(
    st.none() | st.text("ab é\u00a0\n\t\x0b\x1c🎉", max_size=30), min_size=1
)


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(deadline=None)
@given(TEXTS)
def test_split_matches_reference_regex(texts):
    tokenized = words.split(pa.array(["before", *texts], pa.string())[1:])
    flat_words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    assert [flat_words[start:end] for start, end in pairwise(tokenized.bounds)] == [
        *map(plain_words, texts)
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    hashes = words.split(pa.array(texts, pa.string())).windows(width).hashes.tolist()
    ngrams = [
        tuple(doc_words[start : start + width])
        for doc_words in map(plain_words, texts)
        for start in range(len(doc_words) - width + 1)
    ]
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


def test_slices_approximate_target_size_without_splitting_texts():
    texts = pa.array(["aaa", None, "bb", "c" * 20, "", "d"])
    assert batches.slices(texts, 5) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_rebatch_merges_groups_that_span_batches():
    input_batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 3], [4])
    ]
    groups = [
        batch[group_slice]["key"].to_pylist()
        for batch, group_slices in batches.rebatch_by_group(input_batches, ["key"])
        for group_slice in group_slices
    ]
    assert groups == [[1], [2, 2, 2], [3, 3], [4]]


def test_invalid_utf8_bytes_are_replaced(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert collect_sorted_tuples(redact_secrets(invalid_utf8_df)) == [("a\ufffdb",)]
