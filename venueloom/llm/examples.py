"""Helpers for selecting the labelled documents used to train a classifier."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 50_000


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id` modulo `num_folds` is `fold`; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_consistent_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one binary `label` per `doc_id`, ignoring invalid labels and dropping ids with conflicts."""
    typed_df = labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
    return (
        typed_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )


def sample_labelled_rows(
    df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` ids by hash and return their rows with `label` attached.

    `labels_df` should be the output of `get_consistent_labels`.
    """
    sampled_labels_df = labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return df.join(F.broadcast(sampled_labels_df), "doc_id")


def collect_features(
    df: DataFrame,
    features: Sequence[Column | str],
    labels_df: DataFrame,
    max_examples: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels for up to `max_examples` rows, shuffled deterministically."""
    sample_df = sample_labelled_rows(df, labels_df, max_examples).select(
        F.xxhash64("doc_id").alias("turn"), F.array("label", *features).alias("values")
    )
    rows = sample_df.orderBy("turn", "values").limit(max_examples).collect()
    matrix = np.array([row["values"] for row in rows], float).reshape(
        -1, len(features) + 1
    )
    return matrix[:, 1:], matrix[:, 0]
