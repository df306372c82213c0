"""Estimate the probability that a document is high quality from its text and site reputation.

A logistic regression on text statistics provides the evidence for each document. The prior comes
from a hierarchical beta model: the corpus is the prior for each host, and each host is the prior
for its paths. Prior strength at each level is estimated from the between-group variance (empirical
Bayes), so small sites shrink towards the parent level while large sites rely on their own data.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venueloom.llm import examples
from venueloom.llm.text_statistics import FEATURE_COLUMNS, compute_text_statistics
from venueloom.operators.hot_keys import composite_group_key
from venueloom.session import materialize_with_stats

# Bounds on each level's prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e6

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25
# Probabilities are clipped to [epsilon, 1 - epsilon].
_PROBABILITY_EPSILON = 1e-4


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's lowercase host without `www.` and its first path segment; null if malformed."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/?([^/]*)", 1
    )


def score_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    host: Column,
    path: Column,
    max_examples: int = examples.MAX_EXAMPLES,
) -> DataFrame:
    """Return `doc_id`, `text_score`, `host_score`, `path_score`, `score` and `kept` per document.

    The text classifier is trained on at most `max_examples` rows of (`doc_id`, `quality`). Host and
    path scores are leave-one-out estimates over all documents, using each document's label if it
    has one and its text score otherwise. A null host or path falls back to the parent level.

    Texts are not truncated, and null text is treated as empty. Duplicate rows are preserved, and
    `kept` is true for scores of at least 0.5. Null and conflicting labels are ignored; with no
    usable labels, every score is 0.5.
    """
    features = [F.log1p(name) for name in FEATURE_COLUMNS]
    consistent_labels_df = examples.get_consistent_labels(labels_df, "quality")
    stats_df = materialize_with_stats(
        compute_text_statistics(
            docs_df, "doc_id", host.alias("host"), path.alias("path")
        )
    )
    feature_matrix, labels = examples.collect_features(
        stats_df, features, consistent_labels_df, max_examples
    )
    intercept, *coefficients = _fit_logistic_regression(feature_matrix, labels)
    text_log_odds = sum(
        (coef * feature for coef, feature in zip(coefficients, features)), intercept
    )
    sample_log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))

    scored_df = materialize_with_stats(
        stats_df.withColumn("text_score", _sigmoid(text_log_odds))
        .join(consistent_labels_df, "doc_id", "left")
        .withColumn("good", F.coalesce("label", "text_score"))
        .select("doc_id", "host", "path", "text_score", "good")
    )
    corpus_score = F.lit(scored_df.agg(F.avg("good")).first()[0]).cast("double")
    scored_df = _with_posterior_mean(scored_df, ["host"], corpus_score, "host_score")
    scored_df = _with_posterior_mean(
        scored_df, ["host", "path"], F.col("host_score"), "path_score"
    )
    score = _sigmoid(
        _logit(F.col("text_score")) - sample_log_odds + _logit(F.col("path_score"))
    )
    return scored_df.select(
        "doc_id", "text_score", "host_score", "path_score"
    ).withColumns({"score": score, "kept": score >= 0.5})


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _clip_probability(probability: Column) -> Column:
    return F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )


def _logit(probability: Column) -> Column:
    return F.log(_clip_probability(probability) / (1 - _clip_probability(probability)))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit an L2-regularized logistic regression on standardized features using Newton's method.

    Returns the intercept followed by the coefficients, on the original feature scale.
    """
    if not len(labels):
        return [0.0] * (features.shape[1] + 1)
    means = features.mean(axis=0)
    scales = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([np.ones(len(features)), (features - means) / scales])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + _RIDGE_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - _RIDGE_PENALTY * weights
        )
    coefficients = weights[1:] / scales
    return [float(weights[0] - coefficients @ means), *coefficients.tolist()]


def _with_posterior_mean(
    scored_df: DataFrame, group_keys: Sequence[str], prior: Column, output_col: str
) -> DataFrame:
    """Add the leave-one-out posterior mean of each row's group as `output_col`."""
    aggregations = (
        F.count("*").alias("size"),
        F.sum("good").alias("goods"),
        F.avg(prior).alias("mean"),
    )
    group_stats_df = materialize_with_stats(
        scored_df.dropna(subset=group_keys)
        .groupBy(composite_group_key(*group_keys).alias("group"))
        .agg(*aggregations)
        .select("group.*", "size", "goods", "mean")
    )
    strength = _estimate_prior_strength(group_stats_df)
    posterior = (F.col("goods") - F.col("good") + strength * prior) / (
        F.col("size") - 1 + strength
    )
    joined_df = scored_df.join(group_stats_df, list(group_keys), "left")
    return joined_df.select(
        *scored_df.columns, F.coalesce(posterior, prior).alias(output_col)
    )


def _estimate_prior_strength(group_stats_df: DataFrame) -> float:
    """Estimate the beta prior's strength, as a document pseudo-count, by the method of moments.

    A group's squared z-score has expected value 1 + (size - 1) / (strength + 1).
    """
    size = F.col("size")
    mean = _clip_probability(F.col("mean"))
    squared_z_score = (F.col("goods") - size * mean) ** 2 / (size * mean * (1 - mean))
    overdispersion = group_stats_df.agg(
        F.try_divide(F.sum(squared_z_score - 1), F.sum(size - 1))
    ).first()[0]
    if not overdispersion or overdispersion < 0:
        return STRONGEST_PRIOR
    return min(max(1 / overdispersion - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
