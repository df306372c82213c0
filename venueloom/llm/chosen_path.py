"""Chosen Path recursive partitioning, which groups similar sets into small candidate buckets.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set
is represented by a MinHash signature of `NUM_MINHASH_TOKENS` tokens. An oversized bucket is split
by sampling a few token positions and assigning its sets to one child bucket per sampled position
and token value. With 1 / threshold positions sampled on average, a pair at the threshold shares one
child bucket in expectation, while less similar pairs are progressively separated.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom.llm.words import Windows
from venueloom.operators.hot_keys import join_aggregated
from venueloom.operators.reports import union_all
from venueloom.session import materialize_with_stats

NUM_MINHASH_TOKENS = 128
MAX_DEPTH = 6

# Number of tokens used to estimate the mean similarity within an oversized bucket.
_NUM_SKETCH_SIGNS = 32
_HASH_MULTIPLIERS = (
    np.random.default_rng(1).integers(1 << 32, size=NUM_MINHASH_TOKENS, dtype=np.uint32)
    | 1
)


def compute_minhash_tokens(shingles: Windows) -> np.ndarray:
    """Return one row of 32-bit MinHash tokens for each text that has shingles."""
    hashes = (shingles.hashes >> 32).astype(np.uint32)
    starts = shingles.bounds[:-1][np.diff(shingles.bounds) > 0]
    return np.column_stack(
        [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in _HASH_MULTIPLIERS
        ]
    )


def plan_runs(threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of runs and the minimum token matches required for an exact comparison.

    Runs are added until the worst-case pair is found with probability `recall`: one exactly at the
    threshold whose buckets stay oversized down to the last level. Any other qualifying pair is more
    likely to be found.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    match_counts = np.arange(NUM_MINHASH_TOKENS + 1)
    binomial_coeffs = np.array(
        [float(math.comb(NUM_MINHASH_TOKENS, count)) for count in match_counts]
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (NUM_MINHASH_TOKENS - match_counts)
    )
    min_matches = int(np.cumsum(match_pmf).searchsorted((1 - recall) / 4))
    extra_branch_prob, min_branches = math.modf(1 / threshold)
    miss_prob = np.zeros(NUM_MINHASH_TOKENS + 1)
    for _ in range(MAX_DEPTH):
        branch_miss_prob = 1 - match_counts / NUM_MINHASH_TOKENS * (1 - miss_prob)
        miss_prob = branch_miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
        )
    num_runs = 1
    while (match_pmf * (1 - miss_prob**num_runs))[min_matches:].sum() < recall:
        num_runs += 1
        if num_runs > 1000:
            raise ValueError(
                f"A recall of {recall} is out of reach at threshold {threshold}."
            )
    return num_runs, min_matches


def build_candidate_buckets(
    sets_df: DataFrame, threshold: float, num_runs: int, bucket_limit: int
) -> DataFrame:
    """Assign sets to buckets for brute-force comparison, adding `group` and `size` and dropping `tokens`.

    All runs are processed together, one level at a time, and singleton buckets are dropped. A bucket
    is final once it is within `bucket_limit`, at the last level, or too homogeneous to be worth
    splitting: at mean similarity s each branch keeps about sqrt(s) of its sets together, so once s
    reaches the square of the threshold, the children would hold more rows than their parent.
    """
    root_bucket = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(num_runs))).alias(
        "group"
    )
    # Most sets land in singleton buckets after the first split, so avoid shuffling their tokens.
    first_level_df = _split_buckets(
        sets_df.select("set_id", "tokens", root_bucket), threshold
    ).drop("tokens")
    buckets_df = _drop_singleton_buckets(first_level_df).join(sets_df, "set_id")
    final_dfs = []
    is_oversized = F.col("size") > bucket_limit
    for _ in range(MAX_DEPTH - 1):
        buckets_df = materialize_with_stats(
            buckets_df.withColumn("tokens", F.when(is_oversized, F.col("tokens")))
        )
        oversized_df = buckets_df.filter(is_oversized)
        similarity_df = oversized_df.groupBy("group").agg(
            _estimate_mean_similarity().alias("similarity")
        )
        splittable_df = materialize_with_stats(
            similarity_df.filter(F.col("similarity") < threshold**2)
        )
        if splittable_df.isEmpty():
            break
        final_dfs += [
            buckets_df.filter(~is_oversized),
            oversized_df.join(splittable_df, "group", "left_anti"),
        ]
        buckets_df = _drop_singleton_buckets(
            _split_buckets(
                oversized_df.join(splittable_df, "group", "left_semi").drop("size"),
                threshold,
            )
        )
    return union_all([*final_dfs, buckets_df]).drop("tokens")


def _drop_singleton_buckets(buckets_df: DataFrame) -> DataFrame:
    """Keep rows whose bucket has more than one member, and add the bucket `size`."""
    sizes_df = buckets_df.groupBy("group").agg(F.count("*").alias("size"))
    return join_aggregated(
        buckets_df, sizes_df.filter(F.col("size") > 1), ["group"], "inner"
    )


def _estimate_mean_similarity() -> Column:
    """Return an aggregate expression that estimates a bucket's mean pairwise similarity.

    Each token is hashed to a random sign. The expected product of two sets' signs is 1 if their
    tokens match and 0 otherwise, so the squared mean sign estimates the fraction of matching pairs.
    """
    signs = (
        F.signum(F.xxhash64(F.substring("tokens", 4 * n + 1, 4)))
        for n in range(_NUM_SKETCH_SIGNS)
    )
    return sum(F.avg(sign) ** 2 for sign in signs) / _NUM_SKETCH_SIGNS


def _split_buckets(buckets_df: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to child buckets, seeding by bucket hash so all members sample the same positions."""
    uniform_draw = F.pmod(F.xxhash64("group"), F.lit(1 << 20)) / (1 << 20)
    branches = F.explode(
        F.sequence(F.lit(1), F.floor(uniform_draw + 1 / threshold))
    ).alias("branch")
    position = F.pmod(F.xxhash64("group", "branch"), F.lit(NUM_MINHASH_TOKENS)).cast(
        "int"
    )
    token = F.substring("tokens", 4 * position + 1, F.lit(4))
    child_bucket = F.xxhash64("group", "branch", token)
    return (
        buckets_df.select("*", branches)
        .withColumn("group", child_bucket)
        .drop("branch")
    )
