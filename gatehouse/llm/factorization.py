"""A second-order factorization machine with logistic loss (Rendle, 2010), for high-dimensional sparse features.

Lasso penalties on each weight and group lasso penalties on each feature's factors keep nearly all of them at exactly
zero. Training therefore alternates between cheap optimisation steps on a working set and a full pass that finds the
features whose gradient, individually or through pairwise interactions, exceeds their penalty.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gatehouse.llm.arrays import counts_to_offsets, mark_run_starts, sigmoid

_ENTRIES_PER_SLICE = 1 << 18
_POWER_ITERATIONS = 8
_ADAM_STEPS = 60
# Initial learning rates for the weights and the factors.
_LEARNING_RATES = (1.0, 0.3)
# The largest violators join the working set first, because fitting them resolves most of the other violations.
_INITIAL_WORKING_SET_SIZE = 64
# Training has converged when a pass reduces the residuals by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.02
# These keep penalties from vanishing when the fit is nearly perfect or a feature is very rare.
_MIN_NOISE = 0.06
_NORM_SMOOTHING = 0.5
_EPSILON = 1e-30


class SparseRows(NamedTuple):
    """A feature matrix in CSR format. The non-zero entries of row ``r`` are at ``bounds[r]:bounds[r + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Multiply the matrix, raised element-wise to ``power``, by a vector of per-feature weights."""
        products = np.zeros(len(self.bounds) - 1)
        for rows, entries, sizes in self._slices():
            terms = self.values[entries] ** power * weights.take(self.columns[entries])
            products[rows][sizes > 0] = np.add.reduceat(
                terms, counts_to_offsets(sizes)[:-1][sizes > 0]
            )
        return products

    def transposed_dot(
        self, weights: np.ndarray, n_features: int, power: int = 1
    ) -> np.ndarray:
        """Multiply the transposed matrix, raised element-wise to ``power``, by a vector of per-row weights."""
        products = np.zeros(n_features)
        for rows, entries, sizes in self._slices():
            np.add.at(
                products,
                self.columns[entries],
                self.values[entries] ** power * weights[rows].repeat(sizes),
            )
        return products

    def of_features(self, feature_ids: np.ndarray, n_features: int) -> "SparseRows":
        """Select the columns in ``feature_ids`` and reindex them in that order."""
        index_map = np.full(n_features, -1, np.int32)
        index_map[feature_ids] = np.arange(len(feature_ids))
        entries = np.flatnonzero((index_map >= 0)[self.columns])
        return SparseRows(
            np.searchsorted(entries, self.bounds),
            index_map[self.columns[entries]],
            self.values[entries],
        )

    def _slices(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield ``(row slice, entry slice, row sizes)`` chunks to keep temporary arrays small."""
        boundaries = [
            *np.flatnonzero(mark_run_starts(self.bounds[:-1] // _ENTRIES_PER_SLICE)),
            len(self.bounds) - 1,
        ]
        for start, end in pairwise(boundaries):
            yield slice(start, end), slice(
                self.bounds[start], self.bounds[end]
            ), np.diff(self.bounds[start : end + 1])


class FactorizationMachine(NamedTuple):
    """One weight and one ``factors`` column per feature. A pair's interaction is the dot product of their columns."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return sigmoid(_forward(self, features)[0])


def _forward(
    model: FactorizationMachine, features: SparseRows
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return logits and per-factor sums. Interactions take linear time as (square of sum - sum of squares) / 2."""
    factor_sums = [features.dot(factor) for factor in model.factors]
    interactions = sum(total**2 for total in factor_sums) - features.dot(
        (model.factors**2).sum(axis=0), power=2
    )
    return model.bias + features.dot(model.weights) + interactions / 2, factor_sums


def fit_factorization_machine(
    features: SparseRows,
    labels: np.ndarray,
    n_features: int,
    rank: int = 4,
    weight_penalty: float = 1.5,
    factor_penalty: float = 0.9,
    label_noise_rate: float = 0.02,
) -> tuple[np.ndarray, FactorizationMachine]:
    """Minimise regularised log loss. Return the ids of features with non-zero parameters and the model over them.

    Each weight's penalty is ``weight_penalty`` standard deviations of its gradient under noise at the scale of the
    residuals, so it decreases as the fit improves (scaled lasso; Sun and Zhang, 2012). Factors are added once the
    linear weights have converged, and ``rank`` 0 gives logistic regression. ``label_noise_rate`` is the fraction of all
    rows that may be labelled 1 regardless of their features, so that such labels are not attributed to those features.
    With no positive labels, the model predicts a low probability for every row.
    """

    def compute_residuals(probs: np.ndarray) -> np.ndarray:
        return (
            labels * probs / (probs + label_noise_rate * (1 - probs) + _EPSILON) - probs
        )

    rng = np.random.default_rng(0)
    column_norms = _smoothed_column_norms(features, np.ones(len(labels)), n_features)
    # Row 0 of the parameters holds the working set's weights, and the remaining rows hold its factors.
    working_set, parameters = np.empty(0, np.int64), np.empty((1, 0))
    bias = float(np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 1)))
    residuals, noise = compute_residuals(sigmoid(bias)), np.inf
    while 0 < labels.sum() < len(labels):
        previous_noise, noise = noise, np.hypot(residuals.std(), _MIN_NOISE)
        if noise >= (1 - _CONVERGENCE_TOLERANCE) * previous_noise:
            if len(parameters) > rank:
                break
            parameters = np.pad(parameters, ((0, rank), (0, 0)))
        gradient_scores = [
            np.abs(features.transposed_dot(residuals, n_features)) / column_norms
        ]
        if len(parameters) > 1:
            trial_factors = _generate_trial_factors(
                features, residuals, working_set, n_features, rng
            )
            gradient_scores += [
                _interaction_gradient_scores(features, residuals, factor)
                for factor in trial_factors
            ]
        violators = np.unique(
            np.hstack(
                [
                    _select_top_violators(scores, weight_penalty * noise, working_set)
                    for scores in gradient_scores
                ]
            )
        )
        working_set = np.append(working_set, violators)
        parameters = np.pad(parameters, ((0, 0), (0, len(violators))))
        parameters[1:] += rng.normal(0, 0.1, parameters[1:].shape)

        submatrix = features.of_features(working_set, n_features)
        penalties = weight_penalty * noise * column_norms[working_set]
        bias, parameters = _run_proximal_adam(
            submatrix, compute_residuals, bias, parameters, penalties, factor_penalty
        )
        residuals = compute_residuals(
            FactorizationMachine(bias, parameters[0], parameters[1:]).probabilities(
                submatrix
            )
        )
        working_set, parameters = (
            working_set[parameters.any(axis=0)],
            parameters[:, parameters.any(axis=0)],
        )
    return working_set, FactorizationMachine(bias, parameters[0], parameters[1:])


def _smoothed_column_norms(
    features: SparseRows, row_scales: np.ndarray, n_features: int
) -> np.ndarray:
    return _NORM_SMOOTHING + np.sqrt(
        features.transposed_dot(row_scales**2, n_features, power=2)
    )


def _select_top_violators(
    scores: np.ndarray, penalty: float, working_set: np.ndarray
) -> np.ndarray:
    """Return the top features outside the working set whose score exceeds the penalty, enough to double the set."""
    violators = np.setdiff1d(np.flatnonzero(scores > penalty), working_set)
    return violators[
        np.argsort(-scores[violators], kind="stable")[
            : max(len(working_set), _INITIAL_WORKING_SET_SIZE)
        ]
    ]


def _generate_trial_factors(
    features: SparseRows,
    residuals: np.ndarray,
    working_set: np.ndarray,
    n_features: int,
    rng: np.random.Generator,
) -> Iterator[np.ndarray]:
    """Yield two trial factors for scoring candidate interactions, since all-zero factors have no gradient.

    The first has random signs on the working set. The second reduces the loss fastest from zero: it is the leading
    eigenvector of the matrix of residuals summed by feature pair, found by power iteration without materialising pairs.
    """
    yield np.bincount(
        working_set, rng.choice([-1.0, 1.0], len(working_set)), n_features
    ).astype(float)
    diagonal = features.transposed_dot(residuals, n_features, power=2)
    factor = rng.standard_normal(n_features) * features.transposed_dot(
        np.abs(residuals), n_features
    )
    for _ in range(_POWER_ITERATIONS):
        factor = (
            features.transposed_dot(residuals * features.dot(factor), n_features)
            - diagonal * factor
        )
        factor /= np.abs(factor).max(initial=_EPSILON)
    yield factor


def _interaction_gradient_scores(
    features: SparseRows, residuals: np.ndarray, factor: np.ndarray
) -> np.ndarray:
    sums = features.dot(factor)
    n_features = len(factor)
    return np.abs(
        features.transposed_dot(residuals * sums, n_features)
    ) / _smoothed_column_norms(features, sums, n_features)


def _run_proximal_adam(
    features: SparseRows,
    residual_fn: Callable[[np.ndarray], np.ndarray],
    bias: float,
    parameters: np.ndarray,
    weight_penalties: np.ndarray,
    factor_penalty: float,
) -> tuple[float, np.ndarray]:
    """Run full-batch Adam, applying the penalties by soft-thresholding after each step. The bias is an extra column.

    The factor penalty is warmed up gradually, because the gradient of small factors is too weak to overcome it.
    """
    n_features = parameters.shape[1]
    parameters = np.pad(parameters, ((0, 0), (0, 1)))
    weight_penalties = np.append(weight_penalties, 0)
    parameters[0, -1] = bias
    momentum = np.zeros_like(parameters)
    second_moments = np.zeros((2, n_features + 1))
    for progress in np.arange(1, _ADAM_STEPS + 1) / (_ADAM_STEPS + 1):
        model = FactorizationMachine(
            parameters[0, -1], parameters[0, :-1], parameters[1:, :-1]
        )
        logits, factor_sums = _forward(model, features)
        errors = -residual_fn(sigmoid(logits))
        gradient = np.zeros_like(parameters)
        gradient[0, -1] = errors.sum()
        gradient[:, :-1] = [
            features.transposed_dot(errors * total, n_features)
            for total in (1, *factor_sums)
        ]
        gradient[1:, :-1] -= model.factors * features.transposed_dot(
            errors, n_features, power=2
        )
        momentum += 0.2 * (gradient - momentum)
        penalties = weight_penalties, factor_penalty * min(3 * progress, 1) ** 2
        for rows, lr, penalty, second_moment in zip(
            (slice(0, 1), slice(1, None)), _LEARNING_RATES, penalties, second_moments
        ):
            second_moment += 0.2 * ((gradient[rows] ** 2).sum(axis=0) - second_moment)
            step_sizes = lr * (1 - progress) / (np.sqrt(second_moment) + 1e-8)
            updated = parameters[rows] - step_sizes * momentum[rows]
            norms = np.linalg.norm(updated, axis=0)
            parameters[rows] = (
                updated
                * np.maximum(norms - step_sizes * penalty, 0)
                / (norms + _EPSILON)
            )
    return float(parameters[0, -1]), parameters[:, :-1]
