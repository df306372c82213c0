import struct
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.helpers import collect_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from venueloom.llm import max_plus, queries, sentence_pieces


@pytest.fixture(scope="module")
def bpe_file():
    return queries.get_tokenizer_path(queries.SENTENCE_PIECE_FILE)


@pytest.fixture
def unigram_file(tmp_path):
    """Write a unigram model with synthetic pieces and scores as protobuf and return its path."""

    def serialize_piece(text, score, piece_type):
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(text),
            text,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    random = Random(4)
    texts = [
        "▁",
        "▁a",
        *("".join(p) for n in range(1, 5) for p in product("ab", repeat=n)),
    ]
    pieces = [
        serialize_piece(b"<unk>", 0, 2),
        *(serialize_piece(b"<0x%02X>" % byte, 0, 6) for byte in range(256)),
    ]
    pieces += [
        serialize_piece(text.encode(), -random.randrange(256, 2048) / 256, 1)
        for text in texts
    ]
    byte_fallback_spec = b"\x12\x03\x98\x02\x01"
    keep_whitespace_spec = b"\x1a\x02\x20\x00"
    (path := tmp_path / "unigram.model").write_bytes(
        b"".join([*pieces, byte_fallback_spec, keep_whitespace_spec])
    )
    return str(path)


@pytest.mark.parametrize("count", range(1, 8))
def test_best_path_matches_brute_force(count):
    random = np.random.default_rng(count)
    sizes = [1, *random.integers(1, 4, count - 1), 1]
    matrices = [random.random(shape) for shape in zip(sizes, sizes[1:])]

    def score_path(path):
        return sum(matrix[step] for matrix, step in zip(matrices, zip(path, path[1:])))

    assert tuple(max_plus.find_best_path(matrices)) == max(
        product(*map(range, sizes)), key=score_path
    )


def test_chunked_encoding_matches_unchunked_and_round_trips(spark, bpe_file):
    random = Random(2)
    alphabets = ["ab", "etaoin", "the quick ", " \n", "=-", "漢字🎉\U000e0001é", "0 1"]
    texts = ["".join(random.choices(alphabet, k=700)) for alphabet in alphabets]
    texts += [" " * 333, "a" * 333, "=" * 333, "x" * 100, "y" * 101]
    rows = EDGE_CASE_ROWS + list(enumerate(texts))
    encoded_df = sentence_pieces.encode(
        documents(spark, rows), bpe_file, chunk_size=100
    )
    decoded_rows = collect_rows(sentence_pieces.decode(encoded_df, bpe_file))
    reference_encode = SentencePieceProcessor(model_file=bpe_file).encode
    assert Counter(
        (row["doc_id"], row["text"], *row["ids"]) for row in decoded_rows
    ) == Counter(
        (doc_id, text or "", *reference_encode(text or "")) for doc_id, text in rows
    )


def test_chunked_unigram_encoding_has_optimal_score(spark, unigram_file):
    random = Random(5)
    model = SentencePieceProcessor(model_file=unigram_file)
    texts = [
        "".join(random.choices(alphabet, k=300))
        for alphabet in ("ab", "aab", "aabb c") * 4
    ]
    encoded_df = sentence_pieces.encode(
        documents(spark, enumerate(texts)), unigram_file, 20
    )
    for (_, ids), text in zip(
        collect_sorted_tuples(encoded_df, "doc_id", "ids"), texts, strict=True
    ):
        assert model.decode(ids) == text
        assert sum(model.get_score(ids)) == sum(model.get_score(model.encode(text)))


def test_empty_input_and_null_ids_produce_empty_output(spark, bpe_file):
    assert collect_rows(sentence_pieces.encode(documents(spark, []), bpe_file)) == []
    null_ids_df = spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS ids, 'old' AS text")
    assert collect_sorted_tuples(sentence_pieces.decode(null_ids_df, bpe_file)) == [
        (None, "")
    ]


def test_decoding_control_and_unknown_ids_matches_sentencepiece(spark, bpe_file):
    model = SentencePieceProcessor(model_file=bpe_file)
    ids = [model.bos_id(), *model.encode("a 🦩"), model.unk_id(), model.eos_id()]
    decoded_df = sentence_pieces.decode(
        spark.range(1).select(F.lit(ids).alias("ids")), bpe_file
    )
    assert collect_sorted_tuples(decoded_df, "text") == [(model.decode(ids),)]


def test_all_sample_documents_round_trip(spark, sample, sample_texts, bpe_file):
    reference_encode = SentencePieceProcessor(model_file=bpe_file).encode
    actual = collect_sorted_tuples(
        queries.encoded_documents(spark, sample), "doc_id", "ids", "round_trip"
    )
    assert actual == sorted(
        (doc_id, reference_encode(text), True) for doc_id, text in sample_texts.items()
    )
