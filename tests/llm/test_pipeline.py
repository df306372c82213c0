"""End-to-end corpus pipeline tests. The toxic text and the credential are synthetic test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, generate_text
from venueloom.llm import queries


def table(spark, rows):
    return documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))


def write_source(spark, directory, rows):
    table(spark, rows).write.parquet(f"{directory}/documents.parquet")
    labels(spark, "toxic", []).write.parquet(f"{directory}/labels.parquet")
    return str(directory)


def test_each_stage_reads_previous_output_when_resumed_after_failure(
    spark, tmp_path, output, stopped_before
):
    original = generate_text("original", 200)
    passage = generate_text("passage", 60)
    toxic_rows = [(10, f"{original} You idiot.")]
    duplicate_rows = [(12, original), (13, f"{original} more")]
    shared_passage_rows = [
        (n, f"{passage}\n{generate_text(n, 80)}") for n in (14, 15)
    ] + [(16, passage)]
    secret_rows = [(17, "Log in with password=hunter2hunter2 today.")]
    unchanged_rows = [*dict.fromkeys(EDGE_CASE_ROWS), (11, original)]
    trimmed_rows = [(n, generate_text(n, 80)) for n in (14, 15)]
    expected_by_stage = [
        [
            *EDGE_CASE_ROWS,
            (11, original),
            *duplicate_rows,
            *shared_passage_rows,
            *secret_rows,
        ],
        unchanged_rows + shared_passage_rows + secret_rows,
        unchanged_rows + trimmed_rows + secret_rows,
        unchanged_rows + trimmed_rows + [(17, "Log in with password=[SECRET] today.")],
    ]
    source_dir = write_source(
        spark, tmp_path / "source", expected_by_stage[0] + toxic_rows
    )
    with stopped_before("secret_scan"):
        corpus_pipeline.run(spark, source_dir, output.root)
    packed_df = corpus_pipeline.run(spark, source_dir, output.root)

    for (name, _), rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        assert output.read(name).dtypes == table(spark, rows).dtypes
        assert_same_rows(output.read(name), table(spark, rows))
    expected_pieces_df = queries.document_pieces(table(spark, expected_by_stage[-1]))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected_pieces_df)


@pytest.mark.parametrize("rows", [[], [(1, "You idiot.")]])
def test_empty_or_fully_filtered_corpus_produces_no_sequences(spark, tmp_path, rows):
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, write_source(spark, tmp_path, rows))
        )
        == []
    )
