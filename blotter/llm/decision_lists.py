"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, 1995).

A rule is a conjunction of threshold conditions. It is grown on two thirds of the examples until it
covers no negatives, then pruned to the prefix that performs best on the held-out third. The
examples it covers are removed, and the next rule is learned from the rest.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Threshold:
    """A condition of the form ``statistic > value`` or ``statistic <= value``."""

    statistic: str
    above: bool
    value: float

    def holds(self, values: pd.Series | Column) -> pd.Series | Column:
        """Evaluate the condition on a pandas Series or a Spark Column."""
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Threshold, ...]


def format_rule(rule: Rule) -> str:
    """Format a rule as a human-readable string."""
    return " AND ".join(map(str, rule))


def first_match(rules: Sequence[Rule], statistics: Column) -> Column:
    """Build a CASE expression for the text of the first rule matching the struct, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        matches = reduce(
            and_, (cond.holds(statistics[cond.statistic]) for cond in rule)
        )
        case_expr = case_expr.when(matches, format_rule(rule))
    return case_expr


def learn_rules(
    examples: pd.DataFrame, positive: np.ndarray, min_precision: float = 0.75
) -> list[Rule]:
    """Learn an ordered list of rules that identify the positive examples.

    The examples must be in random order. Learning stops at the first rule whose precision is below
    ``min_precision``, with Laplace smoothing applied to penalize rules that cover few examples.
    """
    rules = []
    held_out = np.zeros(len(examples), bool)
    for class_mask in (positive, ~positive):
        held_out[np.flatnonzero(class_mask)[2::3]] = True
    while unpruned_rule := _grow_rule(examples[~held_out], positive[~held_out]):
        rule = _prune_rule(unpruned_rule, examples[held_out], positive[held_out])
        covered = _rule_mask(rule, examples)
        true_pos = covered & positive
        false_pos = covered & ~positive
        precision = (true_pos.sum() + 1) / (covered.sum() + 2)
        if (
            precision < min_precision
            or false_pos[held_out].sum() > true_pos[held_out].sum()
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        positive = positive[~covered]
        held_out = held_out[~covered]
    return rules


def _rule_mask(rule: Rule, examples: pd.DataFrame) -> np.ndarray:
    return reduce(
        and_, (cond.holds(examples[cond.statistic]).to_numpy() for cond in rule)
    )


def _grow_rule(examples: pd.DataFrame, positive: np.ndarray) -> Rule:
    rule: Rule = ()
    while positive.any() and not positive.all():
        candidates = [
            candidate
            for name in examples
            for above in (True, False)
            if (candidate := _best_threshold(examples[name], positive, above))
        ]
        if not candidates:
            break
        _, cond = max(candidates, key=lambda candidate: candidate[0])
        rule += (cond,)
        covered = _rule_mask((cond,), examples)
        examples, positive = examples[covered], positive[covered]
    return rule


def _best_threshold(
    statistic: pd.Series, positive: np.ndarray, above: bool
) -> tuple[tuple[float, float], Threshold] | None:
    """Return ``((gain, margin), threshold)`` for the highest information gain (Quinlan, 1990)."""
    values, inverse = np.unique(statistic, return_inverse=True)
    covered = np.cumsum(np.bincount(inverse))[:-1]
    true_pos = np.cumsum(np.bincount(inverse, positive))[:-1]
    if above:
        covered = len(positive) - covered
        true_pos = positive.sum() - true_pos
    gains = true_pos * np.log2(np.maximum(true_pos, 1) / covered / positive.mean())
    if gains.max(initial=0) < 1e-9:
        return None
    best = gains.argmax()
    low, high = values[best : best + 2]
    margin = (high - low) / (values[-1] - values[0])
    split_value = min((low + high) / 2, np.nextafter(high, low))
    return (gains[best], margin), Threshold(statistic.name, above, float(split_value))


def _prune_rule(rule: Rule, examples: pd.DataFrame, positive: np.ndarray) -> Rule:
    """Return the shortest prefix of a rule with the fewest errors on held-out examples."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return min(
        prefixes, key=lambda prefix: (_rule_mask(prefix, examples) != positive).sum()
    )
