"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 0.5


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row, in which node ``n`` has the children ``2n+1, 2n+2``.

    A node that does not split has an infinite threshold and sends all samples to its left child.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, vectorized over rows and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree_indices = np.arange(num_trees)
        nodes = np.zeros((len(feature_matrix), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                feature_matrix, self.features[tree_indices, nodes], axis=1
            )
            nodes = (
                2 * nodes + 1 + (feature_values > self.thresholds[tree_indices, nodes])
            )
        return _sigmoid(
            self.prior
            + self.leaves[tree_indices, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    feature_matrix: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss. With no rows, every prediction is 0.5."""
    num_internal_nodes = 2**params.depth - 1
    forest = Forest(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_internal_nodes), np.int64),
        thresholds=np.full((params.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((params.trees, num_internal_nodes + 1)),
    )
    if not len(labels):
        return forest
    bin_edges = np.array(
        [_bin_edges(column, params.bins) for column in feature_matrix.T]
    )
    binned_features = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, feature_matrix.T)], np.uint16
    )
    row_indices = np.arange(len(labels))
    margin = np.full(len(labels), forest.prior)
    for tree_index in range(params.trees):
        probabilities = _sigmoid(margin)
        gradient, hessian = probabilities - labels, probabilities * (1 - probabilities)
        nodes = np.zeros(len(labels), np.int64)
        for level_width in 2 ** np.arange(params.depth):
            histograms = _build_histograms(
                binned_features,
                nodes,
                (gradient, hessian, None),
                level_width,
                params.bins,
            )
            split_features, split_bins = _find_best_splits(histograms, params)
            forest.features[tree_index, level_width - 1 : 2 * level_width - 1] = (
                split_features
            )
            forest.thresholds[tree_index, level_width - 1 : 2 * level_width - 1] = (
                bin_edges[split_features, split_bins]
            )
            nodes = 2 * nodes + (
                binned_features[split_features[nodes], row_indices] > split_bins[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, weights, num_internal_nodes + 1)
            for weights in (gradient, hessian)
        )
        forest.leaves[tree_index] = (
            -params.learning_rate * gradient_sums / (hessian_sums + params.l2)
        )
        margin += forest.leaves[tree_index, nodes]
    return forest


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values."""
    distinct_values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(
        column, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    lower_indices = np.searchsorted(distinct_values, quantiles)
    return (distinct_values[lower_indices] + distinct_values[lower_indices + 1]) / 2


def _build_histograms(
    binned_features: np.ndarray,
    nodes: np.ndarray,
    weights: tuple,
    num_nodes: int,
    num_bins: int,
) -> np.ndarray:
    """Sum each array in ``weights`` by node, feature and bin."""
    histograms = np.empty((len(weights), num_nodes, len(binned_features), num_bins))
    node_offsets = nodes * num_bins
    for feature_index, column in enumerate(binned_features):
        flat_indices = node_offsets + column
        for weight_index, weight in enumerate(weights):
            histograms[weight_index, :, feature_index] = np.bincount(
                flat_indices, weight, num_nodes * num_bins
            ).reshape(num_nodes, num_bins)
    return histograms


def _find_best_splits(
    histograms: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child."""
    left = histograms.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left

    def compute_score(node_stats: np.ndarray) -> np.ndarray:
        return node_stats[0] ** 2 / (node_stats[1] + params.l2)

    is_valid_split = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(
        is_valid_split,
        compute_score(left) + compute_score(right) - compute_score(total),
        -np.inf,
    )
    gains = gains.reshape(len(gains), -1)
    split_features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return split_features, np.where(
        gains.max(axis=1) > params.min_gain, split_bins, params.bins - 1
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
