"""Learn an ordered list of threshold rules by sequential covering (Cohen, "Fast effective rule induction", 1995).

A rule is grown on two thirds of the rows that no earlier rule covers, one condition at a time, and pruned on the other
third. Learning stops at the first rule that fails validation on those held-out rows.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_GROW_SET_FRACTION = 2 / 3
_WILSON_Z_SCORE = 1.64


class Condition(NamedTuple):
    """The predicate `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on Spark or NumPy columns, looked up by feature name."""
        return (
            features[self.feature] > self.threshold
            if self.above
            else features[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule], features: dict[str, Column]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            _covers(rule, features), " AND ".join(map(str, rule))
        )
    return case_expr


def learn_rules(
    rows: np.ndarray,
    is_target: np.ndarray,
    min_precision: float = 0.5,
    max_conditions: int = 4,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that match the target rows of a structured array, and return them in evaluation order.

    A rule is accepted if its precision on held-out rows is above `min_precision` with 95% confidence, so labels that
    the features cannot explain add no rules.
    """
    rules, rng = [], np.random.default_rng(seed)
    while is_target.any():
        grow_mask = rng.random(len(rows)) < _GROW_SET_FRACTION
        unpruned_rule = _grow_rule(
            rows[grow_mask], is_target[grow_mask], max_conditions
        )
        prefixes = [
            unpruned_rule[:length] for length in range(1, len(unpruned_rule) + 1)
        ]
        precisions = [
            _precision_lower_bound(
                is_target[~grow_mask][_covers(rule, rows[~grow_mask])]
            )
            for rule in prefixes
        ]
        if max(precisions, default=0) <= min_precision:
            break
        rules.append(prefixes[np.argmax(precisions)])
        uncovered = ~_covers(rules[-1], rows)
        rows, is_target = rows[uncovered], is_target[uncovered]
    return rules


def _covers(rule: Rule, features):
    return reduce(
        lambda acc, x: acc & x, [condition.holds(features) for condition in rule]
    )


def _grow_rule(rows: np.ndarray, is_target: np.ndarray, max_conditions: int) -> Rule:
    rule = ()
    while len(rule) < max_conditions and is_target.any() and not is_target.all():
        candidates = [
            _find_best_condition(rows, is_target, name, above)
            for name in rows.dtype.names
            for above in (True, False)
        ]
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        covered = condition.holds(rows)
        rule, rows, is_target = (*rule, condition), rows[covered], is_target[covered]
    return rule


def _find_best_condition(
    rows: np.ndarray, is_target: np.ndarray, feature: str, above: bool
) -> tuple[float, float, Condition | None]:
    """Return the gain, normalized margin and condition for the threshold with the highest FOIL gain."""
    order = np.argsort(-rows[feature] if above else rows[feature], kind="stable")
    values = rows[feature][order]
    splits = np.flatnonzero(values[1:] != values[:-1])
    if not len(splits):
        return 0.0, 0.0, None
    true_positives = np.cumsum(is_target[order])[splits]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (splits + 1) / is_target.mean()
    )
    last_covered, first_uncovered = values[splits[gains.argmax()] :][:2]
    return (
        gains.max(),
        abs(last_covered - first_uncovered) / values.std(),
        Condition(feature, above, float(last_covered + first_uncovered) / 2),
    )


def _precision_lower_bound(is_target: np.ndarray) -> float:
    """Return the lower bound of the Wilson score interval for the fraction of covered rows that are targets."""
    n = len(is_target)
    tp = int(is_target.sum())
    z = _WILSON_Z_SCORE
    return (
        (tp + z * z / 2 - z * math.sqrt(tp * (n - tp) / n + z * z / 4)) / (n + z * z)
        if n
        else 0.0
    )
