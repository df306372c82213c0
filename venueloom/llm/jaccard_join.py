"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one set, so exact duplicates add no further cost.
2. `chosen_path` groups the sets into buckets, which are brute-forced on their MinHash tokens.
3. Sets in the same connected component of candidates are compared exactly, on their full texts.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom.llm import batches, words
from venueloom.llm.brute_force import (
    TokenMatchMeasure,
    ExactJaccardMeasure,
    link_groups,
)
from venueloom.llm.chosen_path import (
    build_candidate_buckets,
    plan_runs,
    compute_minhash_tokens,
)
from venueloom.llm.components import connected_components
from venueloom.operators.hot_keys import composite_group_key, join_aggregated
from venueloom.session import materialize_with_stats, passing_steps

BUCKET_LIMIT = 256
SETS_PER_TILE = 512
BYTES_PER_TILE = 1 << 21


def similarity_classes(docs: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` for each document. See `linked_texts` for the options.

    `n_links` counts the other rows with similarity greater than or equal to the threshold, including
    identical texts and duplicate rows. A class is a connected component of links, identified by its
    smallest `doc_id`, which is null only if all its ids are null. A text that is null or has no
    words has no links and forms a singleton class. Other columns are ignored.
    """
    keyed_df = docs.select(
        "doc_id", batches.digest(batches.valid_utf8_text()).alias("digest")
    )
    return keyed_df.join(linked_texts(docs, **options), "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep all unlinked documents and exactly one row per similarity class, preserving all columns.

    The row with the smallest `doc_id` in each class is kept, with ties broken by text digest.
    """
    # A non-nullable join key lets both joins reuse the same shuffle of the documents.
    digest = F.coalesce(batches.digest(batches.valid_utf8_text()), F.lit(b""))
    keyed_df = docs.select(F.struct("*").alias("row"), digest.alias("digest"))
    linked_df = _prevent_broadcast(linked_texts(docs, **options))
    unlinked_df = keyed_df.join(linked_df, "digest", "left_anti")
    has_min_id = F.col("class_id").isNull() | (F.col("row.doc_id") == F.col("class_id"))
    representatives_df = keyed_df.join(linked_df.filter("leads"), "digest").filter(
        has_min_id
    )
    deduplicated_df = representatives_df.groupBy(composite_group_key("digest")).agg(
        F.first("row").alias("row")
    )
    return unlinked_df.select("row.*").union(deduplicated_df.select("row.*"))


@passing_steps()
def linked_texts(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.99,
    bucket_limit: int = BUCKET_LIMIT,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return `digest`, `class_id`, `n_links` and `leads` for each distinct text that has links.

    `leads` flags the representative of each class. Shingles are sequences of `width` words, without
    normalization; a shorter text is a single shingle. Every link is verified on all shingles of both
    texts, and a true link is found with probability at least `recall`. `bucket_limit` and
    `tile_sets` only tune how the work is partitioned and never truncate the results.
    """
    num_runs, min_matches = plan_runs(threshold, recall)
    texts = docs.select("doc_id", batches.valid_utf8_text().alias("text"))
    texts = texts.withColumn("digest", batches.digest(F.col("text")))
    sets_df = _build_distinct_sets(texts, width)

    signatures_df = sets_df.select("set_id", "copies", "tokens", "brief")
    candidates_df = link_groups(
        build_candidate_buckets(signatures_df, threshold, num_runs, bucket_limit),
        F.ceil(F.col("size") / tile_sets),
        TokenMatchMeasure(min_matches),
    )
    verified_df = link_groups(
        _attach_texts(_find_connected_groups(candidates_df), sets_df, texts),
        F.ceil(F.greatest(F.col("size") / tile_sets, F.col("bytes") / BYTES_PER_TILE)),
        ExactJaccardMeasure(width, Fraction(threshold).limit_denominator(10**6)),
    )

    link_counts_df = verified_df.groupBy("set_id").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    linked_df = materialize_with_stats(
        sets_df.join(
            link_counts_df.join(_find_connected_groups(verified_df), "set_id"),
            "set_id",
            "left",
        )
        .withColumn("group", F.coalesce("group", "set_id"))
        .select("digest", "doc_id", "group", n_links.alias("n_links"))
        .filter(F.col("n_links") > 0)
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    representatives_df = linked_df.groupBy("group").agg(F.min(sort_key).alias("leader"))
    classes_df = join_aggregated(linked_df, representatives_df, ["group"]).select(
        "digest",
        F.col("leader.doc_id").alias("class_id"),
        "n_links",
        (F.col("digest") == F.col("leader.digest")).alias("leads"),
    )
    return materialize_with_stats(classes_df, lasting=True)


def _build_distinct_sets(texts: DataFrame, width: int) -> DataFrame:
    """Deduplicate texts that have words, returning tokens, minimum `doc_id`, `copies` and a new `set_id`."""
    signatures_df = batches.with_computed_columns(
        texts,
        F.col("text"),
        partial(_compute_signatures, width=width),
        "tokens binary, brief binary",
    )
    return materialize_with_stats(
        signatures_df.filter(F.col("tokens").isNotNull())
        .groupBy("digest", "tokens", "brief", F.octet_length("text").alias("bytes"))
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _compute_signatures(texts: pa.Array, *, width: int) -> batches.Columns:
    """Compute each text's MinHash `tokens` and `brief`, their low bytes, for use within buckets."""
    shingles = words.split(texts).windows(width, keep_short=True)
    token_rows = iter(compute_minhash_tokens(shingles))
    signatures = [
        next(token_rows).astype("<u4").tobytes() if n else None
        for n in np.diff(shingles.bounds)
    ]
    return {
        "tokens": signatures,
        "brief": [signature and signature[::4] for signature in signatures],
    }


def _find_connected_groups(links_df: DataFrame) -> DataFrame:
    """Return the connected component (`group`) of each `set_id` that `link_groups` linked to another."""
    edges_df = links_df.select(
        F.col("set_id").alias("node"), F.col("least").alias("lower")
    )
    components_df = connected_components(
        edges_df.filter(F.col("node") != F.col("lower"))
    )
    roots_df = components_df.select(F.col("root").alias("node"), "root").distinct()
    return components_df.union(roots_df).toDF("set_id", "group")


def _attach_texts(
    groups_df: DataFrame, sets_df: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join grouped sets to their texts, adding each group's set count (`size`) and total `bytes`."""
    members_df = materialize_with_stats(
        groups_df.join(sets_df.drop("tokens", "brief"), "set_id")
    )
    sizes_df = members_df.groupBy("group").agg(
        F.count("*").alias("size"), F.sum("bytes").alias("bytes")
    )
    # Fetch only the copy with the smallest id, which also avoids skew on heavily duplicated texts.
    join_key = F.struct("digest", "doc_id").alias("origin")
    keyed_members_df = join_aggregated(
        members_df.drop("bytes"), sizes_df, ["group"]
    ).select(join_key, "group", "size", "bytes", "set_id", "copies")
    joined_df = _prevent_broadcast(keyed_members_df).join(
        texts.select(join_key, "text"), "origin"
    )
    return joined_df.distinct().drop("origin")


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a trial run on a small corpus reflects the cost at scale."""
    return df.hint("merge")
