"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Lasso logistic regression then selects and weights a small subset of them. The resulting
model is interpretable and runs as a native Spark expression.
"""

import json
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LEARNING_RATE = 0.3

# Fraction of the rows, and of the features, sampled for each tree.
TREE_SAMPLE_FRACTION = 0.7

REDUNDANT_RULE_CORRELATION = 0.97


class Condition(NamedTuple):
    """``statistic > threshold`` if ``above``, and otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a dict of feature arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log-odds are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Compile the rules into a probability expression over a struct of features."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def to_json(self) -> str:
        """Serialise the ensemble to JSON for reuse on other corpora."""
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialise an ensemble from the output of ``to_json``."""
        payload = json.loads(text)
        weights = {
            tuple(map(Condition._make, rule)): weight
            for rule, weight in payload["rules"]
        }
        return cls(payload["intercept"], weights)

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    alpha: float = 0.04,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to feature arrays and binary (0 or 1) labels.

    The lasso penalty is ``alpha / sqrt(len(labels))``, since spurious correlations shrink at that
    rate; longer rules are penalised slightly more. Unless both classes are present, the result is
    an intercept-only model that predicts the smoothed positive rate.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    paths = sorted(set(_tree_paths(features, labels, prior, n_trees, max_depth, seed)))
    rules = _drop_correlated_rules(paths, features, labels)
    design = np.array(
        [np.ones(len(labels), bool), *(_evaluate_rule(r, features) for r in rules)]
    ).T
    penalties = (
        np.array([0, *(len(rule) ** 0.5 for rule in rules)])
        * alpha
        / len(labels) ** 0.5
    )
    intercept, *weights = lasso_logistic(design, labels, penalties).tolist()
    return RuleEnsemble(
        intercept, {r: weight for r, weight in zip(rules, weights) if weight}
    )


def _drop_correlated_rules(
    rules: list[Rule], features: dict[str, np.ndarray], labels: np.ndarray
) -> list[Rule]:
    """Among highly correlated rules, keep the one most correlated with the labels.

    The lasso would otherwise split one weight across all of them. Ties go to the rule with the
    largest margin, as it is the most likely to generalise.
    """
    if not rules:
        return []
    stddevs = {name: values.std() for name, values in features.items()}

    def compute_margin(rule: Rule) -> float:
        signed_distances = [
            (features[name] - threshold) / stddevs[name] * (1 if above else -1)
            for name, above, threshold in rule
        ]
        return np.abs(np.min(signed_distances, axis=0)).min()

    outcomes = [*(_evaluate_rule(rule, features) for rule in rules), labels]
    abs_corr = np.abs(np.corrcoef(outcomes, dtype=np.float32)).round(4)
    selected = []
    scores = [
        (abs_corr[-1, i], compute_margin(rule), -len(rule))
        for i, rule in enumerate(rules)
    ]
    for i in sorted(range(len(rules)), key=scores.__getitem__, reverse=True):
        if (abs_corr[i, selected] < REDUNDANT_RULE_CORRELATION).all():
            selected.append(i)
    return [rules[i] for i in selected]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _tree_paths(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Boost regression trees on the logistic loss, and yield the path to each of their nodes."""
    rng = np.random.default_rng(seed)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    min_samples_leaf = 1 + len(labels) // 500
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        sample_mask = rng.random(len(labels)) < TREE_SAMPLE_FRACTION
        feature_names = rng.permutation(list(features))[
            : int(np.ceil(TREE_SAMPLE_FRACTION * len(sort_indices)))
        ]
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            train_mask, splits = node_mask & sample_mask, []
            for name in feature_names.tolist() if len(path) < max_depth else []:
                rows = sort_indices[name][train_mask[sort_indices[name]]]
                if split := _best_split(
                    features[name][rows], residuals[rows], min_samples_leaf
                ):
                    splits.append((*split, name))
            if not splits:
                hessian = (probs * (1 - probs))[train_mask].sum() + 1
                log_odds[node_mask] += (
                    LEARNING_RATE * residuals[train_mask].sum() / hessian
                )
                continue
            _, threshold, name = max(splits)
            for above in (False, True):
                condition = Condition(name, above, threshold)
                # The new condition implies any earlier one with the same feature and direction.
                rule = tuple(
                    sorted([*(c for c in path if c[:2] != (name, above)), condition])
                )
                nodes.append((rule, node_mask & condition.holds(features)))
                yield rule


def _best_split(
    values: np.ndarray, residuals: np.ndarray, min_samples_leaf: int
) -> tuple[float, float] | None:
    """Return the squared-error gain and threshold of the best split of sorted values, if any."""
    n_left = np.flatnonzero(values[1:] > values[:-1]) + 1
    n_left = n_left[
        (n_left >= min_samples_leaf) & (len(values) - n_left >= min_samples_leaf)
    ]
    if not len(n_left):
        return None
    left_sums = np.cumsum(residuals - residuals.mean())[n_left - 1]
    gains = left_sums**2 * len(values) / (n_left * (len(values) - n_left))
    pos = n_left[gains.argmax()]
    return (
        (gains.max(), float(values[pos - 1] + values[pos]) / 2)
        if gains.max() > 1e-9
        else None
    )


def lasso_logistic(
    design: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Return the weights that minimise the mean logistic loss with per-weight L1 ``penalties``.

    Runs coordinate descent over the distinct rows of a boolean design matrix. Each update is a
    damped Newton step with soft thresholding. Stops when the KKT conditions hold to ``tolerance``.
    """
    packed = np.ascontiguousarray(np.packbits(design, axis=1))
    _, unique_indices, inverse = np.unique(
        packed, axis=0, return_index=True, return_inverse=True
    )
    design, inverse = design[unique_indices], inverse.ravel()
    freqs = np.bincount(inverse) / len(labels)
    positive_freqs = np.bincount(inverse, labels) / len(labels)
    nonzero_rows = [np.flatnonzero(column) for column in design.T]
    design_t = design.T.astype(np.float32)
    weights = np.zeros(len(nonzero_rows))
    log_odds = np.zeros(len(design))
    while True:
        gradient = design_t @ (freqs * _sigmoid(log_odds) - positive_freqs).astype(
            np.float32
        )
        violations = np.abs(gradient + penalties * np.sign(weights)) - penalties * (
            weights == 0
        )
        if violations.max() <= tolerance:
            return weights
        for column in np.argsort(-violations)[
            : np.count_nonzero(violations > tolerance)
        ]:
            rows = nonzero_rows[column]
            probs = _sigmoid(log_odds[rows])
            hessian = freqs[rows] @ (probs * (1 - probs)) + 1e-12
            new_weight = (
                weights[column]
                - (freqs[rows] @ probs - positive_freqs[rows].sum()) / hessian
            )
            new_weight = np.sign(new_weight) * max(
                abs(new_weight) - penalties[column] / hessian, 0
            )
            step = np.clip(new_weight - weights[column], -1, 1)
            weights[column] += step
            log_odds[rows] += step
