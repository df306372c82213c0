"""Small test corpora. All texts are synthetic, and the unusual ones are deliberate edge cases."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    block others row digest score weight spans ids length key words lines windows kept label host
    n_words group document offset lang_pred a.b
""".split()


def generate_text(seed: object, num_words: int, vocab_size: int = 10**6) -> str:
    """Generate seeded random words, with a full stop after every ninth word."""
    rng = Random(str(seed))
    return " ".join(
        f"w{rng.randrange(vocab_size)}" + "." * (position % 9 == 8)
        for position in range(num_words)
    )


LONG_TEXT = generate_text("long", 60_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (None, None),
    (None, generate_text("no id", 60)),
    (4, generate_text("repeated row", 60)),
    (4, generate_text("repeated row", 60)),
    (4, generate_text("repeated id", 60)),
    (5, "\x00 é\u00a0ß\u2003漢字 🎉 \x1c\x85 İ <|endoftext|> <s>  it's\r\n"),
    (-(2**63), "one"),
    (2**63 - 1, LONG_TEXT),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *string_columns: str
) -> DataFrame:
    """Build a DataFrame of (`doc_id`, `text`, *`string_columns`) rows in up to three partitions.

    Also adds a constant column for each name in `CONFLICTING_COLUMN_NAMES`.
    """
    schema = pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(("text", *string_columns), pa.string())
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(table).coalesce(3).withColumns(conflicting_columns)


def labels(spark: SparkSession, label_column: str, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), (label_column, pa.int32())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2).withColumn("label", F.lit("extra"))
