"""Decision list learning by sequential covering with incremental reduced-error pruning (Cohen, 1995).

Each rule is grown on two thirds of the uncovered rows by greedily adding the threshold with the best information gain.
It is then pruned to the prefix that scores best on the held-out third, and accepted only if that score is significant.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_, itemgetter

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each statistic's name to its values for the labelled rows.
Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """The predicate ``statistic > value`` if ``above`` is true, otherwise ``statistic <= value``."""

    statistic: str
    above: bool
    value: float

    def holds[Values: (Column, np.ndarray)](self, values: Values) -> Values:
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value!r}"


@dataclass(frozen=True)
class Rule:
    """Predicts ``verdict`` for rows that satisfy every threshold. ``str(rule)`` is the equivalent SQL predicate."""

    thresholds: tuple[Threshold, ...]
    verdict: bool

    def covers[Values: (Column, np.ndarray)](
        self, get_values: Callable[[str], Values]
    ) -> Values:
        return reduce(
            and_,
            (
                threshold.holds(get_values(threshold.statistic))
                for threshold in self.thresholds
            ),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    """Classifies each row by the first matching rule, falling back to ``default``. Nulls never satisfy a threshold."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def to_json(self) -> str:
        """Serialize to JSON that can be reviewed, edited and kept under version control."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> DecisionList:
        """Deserialize a decision list written by ``to_json``."""
        data = json.loads(text)
        rules = (
            Rule(tuple(Threshold(**t) for t in rule["thresholds"]), rule["verdict"])
            for rule in data["rules"]
        )
        return cls(tuple(rules), data["default"])

    def verdict(self) -> Column:
        """Return the prediction as a single CASE WHEN expression over the statistic columns."""
        return self._first_match(
            [rule.verdict for rule in self.rules], F.lit(self.default)
        )

    def deciding_rule(self) -> Column:
        """Return the SQL text of the first matching rule, or null if the default applies."""
        return self._first_match(map(str, self.rules), F.lit(None).cast("string"))

    def _first_match(self, results: Iterable[object], fallback: Column) -> Column:
        case_expr = F.when(F.lit(False), fallback)
        for rule, result in zip(self.rules, results):
            case_expr = case_expr.when(rule.covers(F.col), result)
        return case_expr.otherwise(fallback)


@dataclass(frozen=True)
class SequentialCovering:
    """Learns a decision list, capped for readability at ``max_rules`` rules of ``max_thresholds`` thresholds each.

    To avoid fitting label noise, a rule must beat random guessing on the pruning set with a z-score of at least
    ``min_deviations``. Training stops after ``attempts`` consecutive grow/prune splits yield no such rule.
    """

    max_rules: int = 32
    max_thresholds: int = 4
    min_deviations: float = 1.5
    attempts: int = 3
    seed: int = 0

    def learn(self, statistics: Statistics, labels: np.ndarray) -> DecisionList:
        """Learn rules for the minority class. The default is the majority class, or true for a tie or empty input.

        Ties between thresholds go to the earlier statistic, and ties between rules go to the shorter rule.
        """
        default = bool(2 * labels.sum() >= len(labels))
        is_target = labels != default
        uncovered = np.ones(len(labels), bool)
        rng = np.random.default_rng(self.seed)
        rules = []
        failures = 0
        while (
            len(rules) < self.max_rules
            and failures < self.attempts
            and is_target[uncovered].any()
        ):
            prune_mask = _sample_third(uncovered & is_target, rng) | _sample_third(
                uncovered & ~is_target, rng
            )
            thresholds = self._grow(statistics, is_target, uncovered & ~prune_mask)
            prefixes = [
                Rule(thresholds[:length], not default)
                for length in range(1, len(thresholds) + 1)
            ]
            scored = [
                (_z_score(is_target[prune_mask & rule.covers(statistics.get)]), rule)
                for rule in prefixes
            ]
            z_score, rule = max(scored, key=itemgetter(0), default=(-math.inf, None))
            if z_score >= self.min_deviations:
                rules.append(rule)
                uncovered = uncovered & ~rule.covers(statistics.get)
                failures = 0
            else:
                failures += 1
        return DecisionList(tuple(rules), default)

    def _grow(
        self, statistics: Statistics, is_target: np.ndarray, covered: np.ndarray
    ) -> tuple[Threshold, ...]:
        thresholds = []
        while (
            len(thresholds) < self.max_thresholds
            and 0 < is_target[covered].sum() < covered.sum()
        ):
            splits = (
                _find_best_splits(name, col[covered], is_target[covered])
                for name, col in statistics.items()
            )
            gain, best = max(
                (split for pair in splits for split in pair),
                key=itemgetter(0),
                default=(0, None),
            )
            if gain <= 0:
                break
            thresholds.append(best)
            covered = covered & best.holds(statistics[best.statistic])
        return tuple(thresholds)


def _sample_third(mask: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    sample_mask = np.zeros_like(mask)
    sample_mask[rng.permutation(np.flatnonzero(mask))[::3]] = True
    return sample_mask


def _z_score(is_correct: np.ndarray) -> float:
    return (2 * int(is_correct.sum()) - len(is_correct)) / math.sqrt(
        max(len(is_correct), 1)
    )


def _find_best_splits(
    statistic: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, Threshold]]:
    """Return ``(gain, threshold)`` for a statistic's best lower and upper bounds, or ``[]`` if it is constant."""
    distinct, inverse = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return []
    rows_below = np.bincount(inverse).cumsum()[:-1]
    targets_below = np.bincount(inverse, is_target).cumsum()[:-1]
    sides = {
        True: (len(values) - rows_below, is_target.sum() - targets_below),
        False: (rows_below, targets_below),
    }
    splits = []
    for above, (n_rows, n_targets) in sides.items():
        gains = n_targets * np.log2(
            np.maximum(n_targets, 1) / n_rows / is_target.mean()
        )
        i = gains.argmax()
        splits.append(
            (
                float(gains[i]),
                Threshold(
                    statistic, above, _round_between(*distinct[i : i + 2].tolist())
                ),
            )
        )
    return splits


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest decimals in the middle half of the interval, falling back to ``low``."""
    midpoint = (low + high) / 2
    rounded = (round(midpoint, decimals) for decimals in range(17))
    return next(
        (
            value
            for value in rounded
            if value < high and abs(value - midpoint) <= (high - low) / 4
        ),
        low,
    )
