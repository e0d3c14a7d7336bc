"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995).

A rule is a conjunction of threshold conditions that predicts rejection. It is grown on two thirds of the examples by
greedily adding the condition with the highest information gain, then pruned to the prefix that scores best on the other
third. Covered examples are removed and the process repeats until no rule helps. Sets of examples are integer bitmasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate, groupby, pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLDS_PER_FEATURE = 256
MIN_SUPPORT = 3


class Threshold(NamedTuple):
    """A condition of the form `feature > value` or `feature <= value`."""

    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"

    def column(self, features: Mapping[str, Column]) -> Column:
        """Return the condition as a boolean column expression."""
        return (
            features[self.feature] > self.value
            if self.above
            else features[self.feature] <= self.value
        )


Rule = tuple[Threshold, ...]


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            reduce(and_, (condition.column(features) for condition in rule)),
            " and ".join(map(str, rule)),
        )
    return case_expr


def _candidate_thresholds(
    feature: str, values: Sequence[float], rejected_mask: int
) -> Iterator[tuple[float, Threshold, int]]:
    """Yield (relative gap, threshold, coverage mask) for splits midway between values where the label changes."""
    order = sorted(range(len(values)), key=values.__getitem__)
    value_masks = [
        (value, sum(1 << row for row in rows))
        for value, rows in groupby(order, values.__getitem__)
    ]
    splits = []
    below_mask = 0
    full_mask = (1 << len(values)) - 1
    for (low, low_mask), (high, high_mask) in pairwise(value_masks):
        below_mask |= low_mask
        if (low_mask | high_mask) & rejected_mask and (
            low_mask | high_mask
        ) & ~rejected_mask:
            splits.append(
                ((high - low) / (abs(high) + abs(low)), (low + high) / 2, below_mask)
            )
    for gap, value, covered in (
        splits[:: len(splits) // THRESHOLDS_PER_FEATURE + 1] + splits[-1:]
    ):
        yield gap, Threshold(feature, False, value), covered
        yield gap, Threshold(feature, True, value), full_mask & ~covered


def _grow_rule(
    coverage: Mapping[Threshold, int], covered: int, rejected_mask: int
) -> Rule:
    def information_gain(condition: Threshold) -> float:
        new_covered = covered & coverage[condition]
        if not (true_positives := (new_covered & rejected_mask).bit_count()):
            return 0.0
        return true_positives * math.log2(
            true_positives
            * covered.bit_count()
            / (new_covered.bit_count() * (covered & rejected_mask).bit_count())
        )

    rule = []
    while (
        coverage
        and covered & ~rejected_mask
        and information_gain(best := max(coverage, key=information_gain)) > 0
    ):
        rule.append(best)
        covered &= coverage[best]
    return tuple(rule)


def learn_rules(
    features: Mapping[str, Sequence[float]], rejected: Sequence[bool]
) -> list[Rule]:
    """Learn an ordered list of rules that predict `rejected` from the features. Examples should be shuffled first."""
    rejected_mask = sum(
        1 << row for row, is_rejected in enumerate(rejected) if is_rejected
    )
    pruning_mask = sum(1 << row for row in range(2, len(rejected), 3))
    # Sort by descending gap so that ties in information gain go to the threshold with the widest gap.
    candidates = [
        candidate
        for name, values in features.items()
        for candidate in _candidate_thresholds(name, values, rejected_mask)
    ]
    coverage = {
        condition: covered for _, condition, covered in sorted(candidates, reverse=True)
    }

    def error_reduction(covered: int) -> int:
        return (covered & rejected_mask).bit_count() - (
            covered & ~rejected_mask
        ).bit_count()

    rules, uncovered = [], (1 << len(rejected)) - 1
    while unpruned_rule := _grow_rule(
        coverage, uncovered & ~pruning_mask, rejected_mask
    ):
        prefix_coverage = list(
            accumulate(map(coverage.get, unpruned_rule), and_, initial=uncovered)
        )
        best_length = max(
            range(1, len(prefix_coverage)),
            key=lambda n: (
                error_reduction(prefix_coverage[n] & pruning_mask),
                error_reduction(prefix_coverage[n]),
                -n,
            ),
        )
        if (
            error_reduction(prefix_coverage[best_length] & pruning_mask) < 0
            or error_reduction(prefix_coverage[best_length]) < MIN_SUPPORT
        ):
            break
        rules.append(unpruned_rule[:best_length])
        uncovered &= ~prefix_coverage[best_length]
    return rules
