"""A decision list of threshold rules, learned by sequential covering and emitted as a Spark expression.

Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the
remaining third (incremental reduced error pruning, with the metrics from Cohen's RIPPER).
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RULES = 32
MAX_CONDITIONS = 4
# Minimum number of previously uncovered positive examples a rule must cover to be accepted.
MIN_SUPPORT = 3

# Maps each feature name to its values, one per example.
Examples = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def covers(self, examples: Examples) -> np.ndarray:
        return np.logical_and.reduce(
            [c.holds(examples[c.feature]) for c in self.conditions]
        )

    def column(self) -> Column:
        return reduce(
            operator.and_, (c.holds(F.col(c.feature)) for c in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    empty_case = F.when(F.lit(False), "")
    return reduce(
        lambda acc, rule: acc.when(rule.column(), str(rule)), rules, empty_case
    )


def learn_decision_list(examples: Examples, is_positive: np.ndarray) -> list[Rule]:
    """Learn rules that cover the positive examples. The examples must already be shuffled.

    Training stops when none of the three choices of pruning fold yields an acceptable rule.
    """
    rules = []
    uncovered = np.ones(len(is_positive), bool)
    failures = 0
    folds = np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)) % 3
    while len(rules) < MAX_RULES and failures < 3:
        grow_mask = uncovered & (folds != failures)
        prune_mask = uncovered & (folds == failures)
        rule = _prune_rule(
            _grow_rule(examples, is_positive, grow_mask),
            examples,
            is_positive,
            prune_mask,
        )
        if (
            rule
            and np.sum(rule.covers(examples) & uncovered & is_positive) >= MIN_SUPPORT
        ):
            rules.append(rule)
            uncovered = uncovered & ~rule.covers(examples)
            failures = 0
        else:
            failures += 1
    return rules


def _grow_rule(
    examples: Examples, is_positive: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the condition with the highest information gain until no negatives are covered."""
    conditions = []
    while (
        len(conditions) < MAX_CONDITIONS
        and 0 < is_positive[covered].sum() < covered.sum()
    ):
        candidates = [
            candidate
            for feature, values in examples.items()
            for candidate in _find_best_conditions(
                feature, values[covered], is_positive[covered]
            )
        ]
        if not candidates:
            break
        _, best = max(candidates, key=operator.itemgetter(0))
        conditions.append(best)
        covered = covered & best.holds(examples[best.feature])
    return conditions


def _find_best_conditions(
    feature: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return a feature's best upper-bound and lower-bound conditions with their FOIL gains."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    cum_rows = np.cumsum(np.bincount(inverse))
    cum_positives = np.cumsum(np.bincount(inverse, is_positive))
    counts_by_side = {
        False: (cum_rows[:-1], cum_positives[:-1]),
        True: (cum_rows[-1] - cum_rows[:-1], cum_positives[-1] - cum_positives[:-1]),
    }
    candidates = []
    for above, (num_covered, num_positives) in counts_by_side.items():
        gains = num_positives * np.log(
            np.maximum(num_positives, 1) / num_covered / is_positive.mean()
        )
        if gains.max(initial=0) > 1e-9:
            best_idx = gains.argmax()
            threshold = _choose_round_threshold(
                *unique_values[best_idx : best_idx + 2].tolist()
            )
            candidates.append((gains[best_idx], Condition(feature, above, threshold)))
    return candidates


def _choose_round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of [low, high]."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    conditions: Sequence[Condition],
    examples: Examples,
    is_positive: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule | None:
    """Return the best prefix of `conditions` on the pruning set, or None if none exceeds 50% precision."""

    def score_rule(rule: Rule) -> float:
        covered_labels = is_positive[rule.covers(examples) & prune_mask]
        return (2 * covered_labels.sum() - len(covered_labels)) / (
            len(covered_labels) + 2
        )

    prefixes = [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]
    return max(
        (rule for rule in prefixes if score_rule(rule) > 0),
        key=score_rule,
        default=None,
    )
