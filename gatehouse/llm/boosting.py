"""Histogram-based gradient-boosted trees for binary classification (Friedman, 2001; Chen and Guestrin, 2016).

A model consists of a few small arrays, so tasks can score rows inline while processing a batch.
"""

from typing import NamedTuple

import numpy as np

from gatehouse.llm.arrays import sigmoid

_NUM_BINS = 64


class BoostedTrees(NamedTuple):
    """Tree ensemble with one array row per tree, in heap order: node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    prior: float
    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each row of a feature matrix."""
        flat_features = features.astype(np.float32).ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        scores = np.full(len(features), self.prior)
        for columns, thresholds, leaves in zip(
            self.columns, self.thresholds, self.leaves
        ):
            node_ids = np.zeros(len(features), np.int64)
            for _ in range(len(columns).bit_length()):
                node_ids = (
                    2 * node_ids
                    + 1
                    + (
                        flat_features[row_offsets + columns[node_ids]]
                        > thresholds[node_ids]
                    )
                )
            scores += leaves[node_ids - len(columns)]
        return scores


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit trees to the log loss gradient, with Newton steps for leaf values. Empty input gives log odds of 0."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    num_splits = 2**depth - 1
    model = BoostedTrees(
        prior,
        np.zeros((num_trees, num_splits), np.int64),
        np.full((num_trees, num_splits), np.inf, np.float32),
        np.zeros((num_trees, num_splits + 1)),
    )
    if not len(labels):
        return model
    feature_columns = features.astype(np.float32).T
    bin_edges = np.stack([_compute_bin_edges(values) for values in feature_columns])
    bins = np.stack(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, feature_columns)
        ]
    )
    row_indices = np.arange(len(labels))
    log_odds = np.full(len(labels), prior)
    for tree_index in range(num_trees):
        probs = sigmoid(log_odds)
        grad_stats = (labels - probs, probs * (1 - probs))
        node_ids = np.zeros(len(labels), np.int64)
        for num_nodes in 2 ** np.arange(depth):
            split_columns, split_bins = _find_best_splits(
                bins, node_ids, num_nodes, grad_stats, l2_reg
            )
            model.columns[tree_index, num_nodes - 1 : 2 * num_nodes - 1] = split_columns
            model.thresholds[tree_index, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                split_columns, split_bins
            ]
            node_ids = 2 * node_ids + (
                bins[split_columns[node_ids], row_indices] > split_bins[node_ids]
            )
        residual_sum, hessian_sum = (
            np.bincount(node_ids, values, num_splits + 1) for values in grad_stats
        )
        model.leaves[tree_index] = learning_rate * residual_sum / (hessian_sum + l2_reg)
        log_odds += model.leaves[tree_index, node_ids]
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values. The last edge is infinite and means no split."""
    distinct_values = np.unique(values)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    grad_stats: tuple[np.ndarray, np.ndarray],
    l2_reg: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split column and the last bin assigned to the left child for each node in a tree level."""
    histogram_indices = bins + node_ids * _NUM_BINS
    left_residual, left_hessian = (
        np.stack(
            [
                np.bincount(indices, values, num_nodes * _NUM_BINS).reshape(
                    num_nodes, _NUM_BINS
                )
                for indices in histogram_indices
            ],
            1,
        ).cumsum(axis=2)
        for values in grad_stats
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gain = left_residual**2 / (left_hessian + l2_reg) + right_residual**2 / (
        right_hessian + l2_reg
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
