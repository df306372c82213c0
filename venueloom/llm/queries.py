"""Queries that run each corpus operator on full source tables and return a comparable report.

The source directory contains `documents.parquet` (doc_id, text, lang, source, n_chars),
`labels.parquet` (doc_id, quality, toxic) and `embeddings.parquet` (vec_id, embedding).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venueloom.llm import (
    batches,
    byte_bpe,
    examples,
    jaccard_join,
    language_id,
    nearest_neighbours,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sentence_pieces,
    substring_dedup,
    toxicity,
)
from venueloom.llm.text_statistics import COUNT_COLUMNS

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"

# Reference implementation of `repeated_passages` in DuckDB SQL.
REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS last
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM placed
), counted AS (
    SELECT *, place + 34 <= last AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(ifnull(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def train_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, source_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels, holding out one of five folds."""
    labels_df = read_table(spark, source_dir, "labels")
    return toxicity.fit(docs_df, labels_df.filter(~examples.in_fold(0, 5)))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs_df = read_table(spark, source_dir, "documents")
    scored_df = train_toxicity_model(spark, docs_df, source_dir).score(docs_df)
    return scored_df.select(
        "doc_id",
        examples.in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_clauses",
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's counts, whether it passes the quality rules, and the matching rule."""
    docs_df, labels_df = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = quality_rules.evaluate_quality(docs_df, labels_df)
    return evaluated_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rule")


def encoded_documents(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_file = get_tokenizer_path(SENTENCE_PIECE_FILE, tokenizer_dir)
    encoded_df = sentence_pieces.encode(
        read_table(spark, source_dir, "documents"), model_file
    )
    return sentence_pieces.decode(encoded_df, model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (batches.digest(F.col("text")) == F.col("digest")).alias("round_trip"),
    )


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs_df = read_table(spark, source_dir, "documents")
    held_out = examples.in_fold(2, 4)
    predictions_df = language_id.fit(docs_df.filter(~held_out)).predict(docs_df)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a hash of the text left."""
    docs_df = read_table(spark, source_dir, "documents").select("doc_id", "text")
    single_spaced = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return substring_dedup.remove_repeated_passages(docs_df).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(F.coalesce(single_spaced, F.lit(""))), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score, using `source` and `lang` as the host and path."""
    docs_df, labels_df = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    held_out = examples.in_fold(0, 5)
    scored_df = quality_classifier.score_quality(
        docs_df, labels_df.filter(~held_out), host=F.col("source"), path=F.col("lang")
    )
    return scored_df.withColumn("held_out", held_out)


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, source_dir, "embeddings")
    index = nearest_neighbours.build_index(embeddings_df)
    return nearest_neighbours.search(
        index, embeddings_df.filter(F.col("vec_id") % 20 == 0)
    )


def document_pieces(
    docs_df: DataFrame, tokenizer_dir: str | None = None, as_bytes: bool = False
) -> DataFrame:
    """Tokenize documents and split them into pieces that fit in a training sequence."""
    vocabulary_path = get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    return byte_bpe.tokenize_into_pieces(
        docs_df, vocabulary_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, as_bytes
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    docs_df = read_table(spark, source_dir, "documents")
    pieces_df = document_pieces(docs_df, tokenizer_dir, as_bytes=True)
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a hash of the known-format spans."""

    def format_spans(spans):
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind):
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    known_format_spans = F.filter(
        "spans", lambda span: span.kind != secret_scan.NOVEL_KIND
    )
    docs_df = read_table(spark, source_dir, "documents")
    return secret_scan.find_secrets(docs_df, whole_matches=True).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in secret_scan.SECRET_PATTERNS),
        F.sha2(format_spans(known_format_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return jaccard_join.similarity_classes(read_table(spark, source_dir, "documents"))
