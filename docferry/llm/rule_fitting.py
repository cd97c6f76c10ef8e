"""Fit a sparse rule ensemble to a sample (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees generate candidate rules, one per root-to-node path. A lasso logistic
regression then fits the rule weights and shrinks most of them to zero.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.15
_ROW_SHARE, _FEATURE_SHARE = 0.7, 0.4
_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 25, 30, 1e-4


class Condition(NamedTuple):
    """A split predicate: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on any mapping from feature names to arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Features = dict[str, np.ndarray]


def fit_rules(
    features: Features,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    penalty: float,
    seed: int,
) -> tuple[float, dict[Rule, float]]:
    """Return the intercept and nonzero rule weights. No rules are fitted if a class is missing."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return prior, {}
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask = {}
    for rule in sorted(
        _generate_candidate_rules(features, labels, prior, n_trees, depth, seed),
        key=len,
    ):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    design = np.column_stack(
        [np.ones(len(labels), bool), *(_evaluate_rule(r, features) for r in rules)]
    )
    intercept, *weights = fit_lasso_logistic(design, labels, penalty).tolist()
    return intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}


def _evaluate_rule(rule: Rule, features: Features) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(features) for condition in rule])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _generate_candidate_rules(
    features: Features,
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Fit boosted trees with row and feature subsampling, and yield each root-to-node path."""
    rng = np.random.default_rng(seed)
    margin = np.full(len(labels), prior)
    for _ in range(n_trees):
        probs = _sigmoid(margin)
        gradient = labels - probs
        hessian = probs * (1 - probs)
        feature_names = rng.permutation(list(features))[
            : int(_FEATURE_SHARE * len(features)) + 1
        ]
        nodes = [((), np.flatnonzero(rng.random(len(labels)) < _ROW_SHARE))]
        while nodes:
            path, rows = nodes.pop()
            node_features = {
                name: features[name][rows] for name in feature_names.tolist()
            }
            split = len(path) < depth and _find_best_split(
                node_features, gradient[rows], hessian[rows]
            )
            if split:
                for condition in (split, split._replace(above=False)):
                    yield (*path, condition)
                    nodes.append(
                        ((*path, condition), rows[condition.holds(node_features)])
                    )
            elif path:
                leaf_value = gradient[rows].sum() / (hessian[rows].sum() + 1)
                margin += _LEARNING_RATE * leaf_value * _evaluate_rule(path, features)


def _find_best_split(
    features: Features, gradient: np.ndarray, hessian: np.ndarray
) -> Condition | None:
    """Return the midpoint split with the highest gain, or None if no split reduces the loss."""
    total_grad = gradient.sum()
    total_hess = hessian.sum()
    best_split = None
    best_gain = total_grad**2 / (total_hess + 1) + _TOLERANCE
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        values = values[order]
        left_grad = np.cumsum(gradient[order])[:-1]
        left_hess = np.cumsum(hessian[order])[:-1]
        gains = left_grad**2 / (left_hess + 1) + (total_grad - left_grad) ** 2 / (
            total_hess - left_hess + 1
        )
        gains[values[1:] == values[:-1]] = 0
        if gains.max(initial=0) > best_gain:
            idx = gains.argmax()
            best_split = Condition(name, True, float(values[idx : idx + 2].mean()))
            best_gain = gains[idx]
    return best_split


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights for binary columns, minimising mean log loss plus ``penalty`` times the L1 norm.

    The first column is the intercept and is not penalised. Each Newton step is solved by
    coordinate descent, then halved until it does not increase the objective (backtracking).
    """
    labelled_rows = np.column_stack([labels > 0, design])
    _, unique_idx, counts = np.unique(
        np.packbits(labelled_rows, axis=1),
        axis=0,
        return_index=True,
        return_counts=True,
    )
    labels, design, sample_weights = (
        labels[unique_idx],
        design[unique_idx].astype(float),
        counts / len(labels),
    )
    penalties = np.append(0.0, np.full(design.shape[1] - 1, penalty))

    def objective(weights: np.ndarray) -> float:
        margin = design @ weights
        return sample_weights @ (
            np.logaddexp(0, margin) - labels * margin
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        hessian = (
            design.T * (sample_weights * np.maximum(probs * (1 - probs), 1e-6)) @ design
        )
        gradient = design.T @ (sample_weights * (probs - labels))
        step = _coordinate_descent(weights, gradient, hessian, penalties) - weights
        while objective(weights + step) > objective(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_SWEEPS):
        previous_weights = weights.copy()
        for column, row in enumerate(hessian):
            rho = weights[column] * row[column] - gradient[column]
            excess = abs(rho) - penalties[column]
            new_weight = np.copysign(excess / row[column], rho) if excess > 0 else 0.0
            if new_weight != weights[column]:
                gradient += (new_weight - weights[column]) * row
                weights[column] = new_weight
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights
