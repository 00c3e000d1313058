"""Cumulative-link (proportional odds) regression, following McCullagh (1980).

One score per example is shared by all grades, and ``P(grade > g) = sigmoid(score - thresholds[g])``.
The parameter vector holds the weights followed by one unconstrained parameter per threshold. Thresholds
approximate these parameters when they are well separated, and stay ordered for any parameter values.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from fieldmetrics.llm.tasks import sizes_to_offsets, split_by_weight

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Keeps a threshold finite when a grade has no examples.
_THRESHOLD_PRECISION = 1e-5
_LBFGS_HISTORY_SIZE = 20
_FEATURE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ElasticNetPrior:
    """Elastic net penalty on weight ``w``: ``tolls * |w|`` (L1) plus ``precisions * w ** 2 / 2`` (L2)."""

    tolls: np.ndarray
    precisions: np.ndarray


@dataclass(frozen=True)
class Examples:
    """Graded examples with binary features in CSR layout: example ``i`` starts at offset ``bounds[i]``."""

    bounds: np.ndarray
    features: np.ndarray
    grades: np.ndarray

    def only(self, mask: np.ndarray) -> "Examples":
        """Return the examples selected by a boolean mask."""
        sizes = np.diff(self.bounds)
        return Examples(
            sizes_to_offsets(sizes[mask]),
            self.features[mask.repeat(sizes)],
            self.grades[mask],
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of each example's feature weights."""
        scores = np.zeros(len(self.grades))
        for rows, feature_ids, sizes in self._blocks:
            scores[rows] = np.add.reduceat(
                weights.take(feature_ids), sizes_to_offsets(sizes)[:-1]
            )
        return scores

    def loss(self, n_weights: int, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log likelihood and its gradient, both additive across sets of examples."""
        weights, threshold_params = np.split(params, [n_weights])
        loss, score_grad, param_grad = _ordinal_loss_and_gradients(
            self.scores(weights), self.grades, threshold_params
        )
        weight_grad = np.zeros(n_weights)
        for rows, feature_ids, sizes in self._blocks:
            np.add.at(weight_grad, feature_ids, score_grad[rows].repeat(sizes))
        return loss, np.append(weight_grad, param_grad)

    @cached_property
    def _blocks(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Batches of non-empty examples, as (row indices, feature ids, feature counts per row)."""
        sizes = np.diff(self.bounds)
        non_empty = np.flatnonzero(sizes)
        batches = (
            non_empty[start:end]
            for start, end in split_by_weight(sizes[non_empty], _FEATURE_BATCH_SIZE)
        )
        spans = (
            (rows, slice(self.bounds[rows[0]], self.bounds[rows[-1] + 1]))
            for rows in batches
        )
        return [(rows, self.features[span], sizes[rows]) for rows, span in spans]


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > g)`` for each score and each grade except the highest."""
    return _sigmoid(scores[:, None] - thresholds)


def fit(
    loss: Objective, prior: ElasticNetPrior, counts: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Find the maximum a posteriori (MAP) parameters, using ``start`` as the initial guess.

    ``loss`` sums :meth:`Examples.loss` over all examples, local or distributed, and ``counts`` gives
    the number of examples with each feature.
    """
    n_thresholds = len(start) - len(counts)
    precisions = np.append(prior.precisions, [_THRESHOLD_PRECISION] * n_thresholds)
    # Precondition each parameter by its curvature so rare and common features converge at similar rates.
    example_counts = np.append(counts, [counts.max(initial=100) / 100] * n_thresholds)
    scales = (precisions + example_counts / 100) ** -0.5

    def objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        params = scaled_params * scales
        value, gradient = loss(params)
        return (
            value + precisions @ params**2 / 2,
            (gradient + precisions * params) * scales,
        )

    return (
        _minimize(
            objective,
            np.append(prior.tolls, [0.0] * n_thresholds) * scales,
            start / scales,
        )
        * scales
    )


def gain_lower_bounds(
    gradients: np.ndarray, prior: ElasticNetPrior, counts: np.ndarray
) -> np.ndarray:
    """Return, for each weight, a lower bound on the log posterior gain from letting it alone become nonzero."""
    return np.maximum(np.abs(gradients) - prior.tolls, 0) ** 2 / (
        2 * prior.precisions + counts
    )


def params_to_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters to ascending thresholds."""
    return np.cumsum(
        np.append(
            threshold_params[0], np.logaddexp(0, np.diff(threshold_params)) + 1e-6
        )
    )


def fit_thresholds(scores: np.ndarray, grades: np.ndarray, n_grades: int) -> np.ndarray:
    """Fit the thresholds that maximise the likelihood of the grades, holding the scores fixed."""

    def loss(threshold_params: np.ndarray) -> tuple[float, np.ndarray]:
        value, _, param_grad = _ordinal_loss_and_gradients(
            scores, grades, threshold_params
        )
        return value, param_grad

    empty = np.zeros(0)
    return params_to_thresholds(
        fit(loss, ElasticNetPrior(empty, empty), empty, np.zeros(n_grades - 1))
    )


def _ordinal_loss_and_gradients(
    scores: np.ndarray, grades: np.ndarray, threshold_params: np.ndarray
) -> tuple:
    """Return the negative log likelihood and its gradients with respect to scores and threshold parameters."""
    edges = np.concatenate(
        [[-np.inf], params_to_thresholds(threshold_params), [np.inf]]
    )
    lower = edges[grades] - scores
    upper = edges[grades + 1] - scores
    width = np.diff(edges)[grades]
    # Factor sigmoid(upper) - sigmoid(lower) into a product to avoid catastrophic cancellation.
    losses = (
        np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-width))
    )
    width_term = np.exp(-width) / -np.expm1(-width)
    upper_grad = -_sigmoid(-upper) - width_term
    lower_grad = _sigmoid(lower) + width_term
    edge_grad = np.bincount(grades, lower_grad, len(edges)) + np.bincount(
        grades + 1, upper_grad, len(edges)
    )
    increment_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(
        1, _sigmoid(np.diff(threshold_params))
    )
    return losses.sum(), -upper_grad - lower_grad, -np.diff(increment_grad, append=0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _minimize(
    objective: Objective, tolls: np.ndarray, point: np.ndarray, steps: int = 200
) -> np.ndarray:
    """Minimise ``objective(x) + tolls @ |x|`` using orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007)."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(point)
    loss += tolls @ np.abs(point)
    for _ in range(steps):
        pseudo_gradient = gradient + np.where(
            point != 0, tolls * np.sign(point), -np.clip(gradient, -tolls, tolls)
        )
        orthant = np.sign(np.where(point != 0, point, -pseudo_gradient))
        step = -_apply_inverse_hessian(pseudo_gradient, history)
        while True:
            # Project onto the orthant: clamp a weight to zero if it would cross zero or leave it uphill.
            trial = np.where(
                (tolls > 0) & (np.sign(point + step) != orthant), 0, point + step
            )
            smooth_loss, trial_gradient = objective(trial)
            gain = loss - smooth_loss - tolls @ np.abs(trial)
            if gain >= max(1e-4 * pseudo_gradient @ (point - trial), 0):
                break
            step /= 2
            if np.abs(step).max() < 1e-12:
                return point
        step = trial - point
        grad_diff = (trial_gradient - gradient) * (trial != point)
        point = trial
        loss = loss - gain
        gradient = trial_gradient
        if gain <= 1e-6 * max(loss, 1):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = gradient * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
