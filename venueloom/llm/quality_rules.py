"""Filter documents with two fixed rules and a decision list learned from labelled documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venueloom.llm import decision_list, examples
from venueloom.llm.decision_list import Rule
from venueloom.llm.text_statistics import FEATURE_COLUMNS, compute_text_statistics
from venueloom.session import materialize_with_stats

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def learn_rules(
    stats_df: DataFrame, labels_df: DataFrame, max_examples: int = examples.MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules for `quality` 0 from at most `max_examples` rows of `compute_text_statistics`."""
    consistent_labels_df = examples.get_consistent_labels(labels_df, "quality")
    feature_matrix, labels = examples.collect_features(
        stats_df, FEATURE_COLUMNS, consistent_labels_df, max_examples
    )
    return decision_list.learn_decision_list(
        dict(zip(FEATURE_COLUMNS, feature_matrix.T)), labels == 0
    )


def apply_rules(stats_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `base_failed` (a fixed rule failed), `kept` and `rule` (first matching learned rule)."""
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    matched_rule = decision_list.first_match(rules)
    return stats_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & matched_rule.isNull(),
            "rule": matched_rule,
        }
    )


def evaluate_quality(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = examples.MAX_EXAMPLES
) -> DataFrame:
    """Return each document's `doc_id`, text statistics and the columns added by `apply_rules`.

    Texts are not truncated, and null or empty text fails the minimum word count. Duplicate rows are
    preserved, and other columns are ignored. Null and conflicting labels are excluded from
    training; with no usable labels, only the fixed rules apply.
    """
    stats_df = materialize_with_stats(compute_text_statistics(docs_df, "doc_id"))
    return apply_rules(stats_df, learn_rules(stats_df, labels_df, max_examples))
