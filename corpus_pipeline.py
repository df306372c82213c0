"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE_DIR OUTPUT_DIR

Each stage reads the previous stage's output. When rerun with the same output directory, the
pipeline resumes after the last completed stage, or restarts if its input has changed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venueloom.llm import batches, jaccard_join, packing, queries, secret_scan, toxicity
from venueloom.llm.substring_dedup import remove_repeated_passages
from venueloom.session import build_session
from venueloom.sources.files import Location
from venueloom.sources.warehouse import Warehouse, make_deterministic_tag


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model classifies as toxic; null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate cluster; texts without words are all kept."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop documents that consist entirely of them.

    All other rows are unchanged, including those with null or empty text.
    """
    extra_columns = F.struct(*batches.columns_except(docs, "doc_id", "text")).alias(
        "row"
    )
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", extra_columns))
    retained_df = deduped_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    return _with_char_count(
        retained_df.select("doc_id", "text", "row.*").select(
            batches.columns_except(docs)
        )
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every detected secret without dropping any rows."""
    return _with_char_count(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into pieces and assign each piece a sequence and an offset.

    Null text is treated as empty. `packing.assemble_sequences` converts the result to one row per
    sequence.
    """
    return packing.pack_pieces(queries.document_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, write one table per stage, and return the final table.

    Tables are named after their stage. Without `output_dir`, they are written to a new directory
    under `spark.checkpoint.dir`. Extra columns are passed through until the packing stage, and
    empty input produces empty tables.
    """
    warehouse = Warehouse(spark, output_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    input_locations = (
        Location(spark, f"{sf_dir}/{name}.parquet") for name in ("documents", "labels")
    )
    input_fingerprint = make_deterministic_tag(
        sf_dir, *(location.version() for location in input_locations)
    )
    tag = warehouse.run_tag(input_fingerprint, [name for name, _ in STAGES])
    for name, stage in STAGES:
        if not warehouse.has(name, tag):
            warehouse.replace(name, stage(spark, docs, sf_dir), tag)
        docs = warehouse.read(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder to write each stage's table to")
    arguments = parser.parse_args()
    run(build_session(), arguments.source_dir, arguments.output_dir)
