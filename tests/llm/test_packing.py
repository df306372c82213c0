import math
import struct
import zlib
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import group_rows, collect_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from venueloom.llm import packing, queries
from venueloom.llm.byte_bpe import ByteBpeEncoder, tokenize_into_pieces

FRAGMENTS = [
    *" \n\t\u00a0\u3000\x85\x1caé漢1.🎉\u0301",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.get_tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def whole_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return ByteBpeEncoder(Path(vocabulary).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(encoder, whole_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        *map(whole_ids, texts)
    ]


def reference_token_pieces(rows, tokenize, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenize(text), 2]
        end_offsets = range(len(token_ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, piece_index, start, end - start, tuple(token_ids[start:end])


def count_sequences(packed_pieces, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = group_rows(packed_pieces, "sequence_id").values()
    for pieces in sequences:
        num_tokens = 0
        for piece in sorted(pieces, key=lambda piece: piece["offset"]):
            assert piece["offset"] == num_tokens
            num_tokens += piece["length"]
        assert num_tokens <= capacity
    return len(sequences)


def test_best_fit_assigns_item_to_fullest_bin_with_room():
    assert packing.best_fit([6, 7, 3, 4, 10, 1], 10) == [[0, 3], [1, 2], [4], [5]]


def test_edge_case_rows_are_split_packed_and_assembled_into_sequences(
    spark, vocabulary, whole_ids
):
    rows = EDGE_CASE_ROWS + [(n, " a" * n) for n in (62, 63, 64, 127)]
    packed_df = packing.pack_pieces(
        tokenize_into_pieces(documents(spark, rows), vocabulary, 64, 2), 64
    )
    pieces = collect_rows(packed_df)
    assert Counter(
        (p["doc_id"], p["piece"], p["start"], p["length"], tuple(p["ids"]))
        for p in pieces
    ) == Counter(reference_token_pieces(rows, whole_ids, 64))
    tokens_by_sequence = dict(
        collect_sorted_tuples(
            packing.assemble_sequences(packed_df), "sequence_id", "ids"
        )
    )
    assert len(tokens_by_sequence) == count_sequences(pieces, 64)
    assert all(
        tokens_by_sequence[p["sequence_id"]][p["offset"] :][: p["length"]] == p["ids"]
        for p in pieces
    )


@pytest.mark.parametrize(
    ("lengths", "most"),
    [
        ([1] * 1000, 13),
        ([60] * 500, 500),
        (Random(1).choices(range(1, 20), k=1000), 105),
        ([], 0),
    ],
)
def test_merges_underfilled_bins_across_tasks(spark, lengths, most):
    """Bins are never split when merged, so 25 tasks' bins of about 40 tokens can at best pair up."""
    pieces_df = spark.createDataFrame(
        pa.table({"length": pa.array(lengths, pa.int64())})
    )
    conflicting_columns = dict.fromkeys(
        ["key", "row", "offset", "task"], F.lit("extra")
    )
    packed_pieces = collect_rows(
        packing.pack_pieces(
            pieces_df.withColumns(conflicting_columns), 100, items_per_task=40
        )
    )
    assert sorted(piece["length"] for piece in packed_pieces) == sorted(lengths)
    assert count_sequences(packed_pieces, 100) <= most


@pytest.mark.parametrize("length", ["101", "0", "NULL"])
def test_rejects_piece_with_invalid_length(spark, length):
    with pytest.raises(Exception, match="from 1 to 100 tokens"):
        packing.pack_pieces(spark.sql(f"SELECT INT({length}) AS length"), 100)


def test_sample_sequence_count_is_within_two_percent_of_lower_bound(
    spark, sample, sample_texts, whole_ids
):
    packed_pieces = collect_rows(queries.packed_pieces(spark, sample))
    assert sorted(tuple(piece.values())[:5] for piece in packed_pieces) == sorted(
        (*metadata, zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)))
        for *metadata, token_ids in reference_token_pieces(
            sample_texts.items(), whole_ids, 1024
        )
    )
    lower_bound = math.ceil(sum(piece["length"] for piece in packed_pieces) / 1024)
    assert count_sequences(packed_pieces, 1024) <= 1.02 * lower_bound
