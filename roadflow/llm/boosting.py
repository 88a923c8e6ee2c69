"""Histogram-based gradient-boosted trees for binary classification, stored and evaluated as flat arrays."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_SHRINKAGE = 1.0
_MIN_HESSIAN = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's positive-class probability, traversing all trees together level by level."""
        num_trees, num_internal = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    np.take_along_axis(samples, self.features[tree, node], 1)
                    > self.thresholds[tree, node]
                )
            )
        return _sigmoid(self.base + self.leaves[tree, node - num_internal].sum(axis=1))

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 4,
        rate: float = 0.15,
    ) -> "BoostedTrees":
        """Fit labels in [0, 1] by Newton boosting on the log loss. With no samples, the model always predicts 0.5."""
        num_internal = 2**depth - 1
        num_features = samples.shape[1]
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        shape = trees, num_internal
        model = cls(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros((trees, num_internal + 1)),
            np.log(prior_odds),
        )
        if not len(samples):
            return model
        bin_edges = np.quantile(samples, np.arange(1, _NUM_BINS) / _NUM_BINS, axis=0).T
        binned = np.array(
            [
                np.searchsorted(bin_edges[feature], samples[:, feature])
                for feature in range(num_features)
            ]
        )
        margins = np.full(len(samples), model.base)
        for tree in range(trees):
            probs = _sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            node = np.zeros(len(samples), np.int64)
            for level in range(depth):
                feature, split_bin, gain = _find_best_splits(
                    binned, node, 2**level, residuals, hessians
                )
                level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                model.features[tree, level_nodes] = feature
                model.thresholds[tree, level_nodes] = np.where(
                    gain > 0, bin_edges[feature, split_bin], np.inf
                )
                node = 2 * node + (
                    samples[np.arange(len(samples)), feature[node]]
                    > model.thresholds[tree, level_nodes][node]
                )
            residual_sums, hessian_sums = (
                np.bincount(node, values, num_internal + 1)
                for values in (residuals, hessians)
            )
            model.leaves[tree] = rate * residual_sums / (hessian_sums + _SHRINKAGE)
            margins += model.leaves[tree, node]
        return model


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best split for each node in a level: the feature, the last bin of the left child, and the gain."""
    histogram_indices = node * _NUM_BINS + binned
    cum_residuals, cum_hessians = (
        np.stack(
            [
                np.bincount(idx, values, num_nodes * _NUM_BINS).reshape(
                    num_nodes, _NUM_BINS
                )
                for idx in histogram_indices
            ],
            1,
        ).cumsum(axis=2)
        for values in (residuals, hessians)
    )
    left = cum_residuals[..., :-1], cum_hessians[..., :-1]
    parent = cum_residuals[..., -1:], cum_hessians[..., -1:]
    right = parent[0] - left[0], parent[1] - left[1]
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + _SHRINKAGE) for sums in (left, right, parent)
    )
    gains = np.where(
        np.minimum(left[1], right[1]) >= _MIN_HESSIAN,
        left_score + right_score - parent_score,
        0,
    )
    best_split = gains.reshape(num_nodes, -1).argmax(axis=1)
    return *np.divmod(best_split, _NUM_BINS - 1), gains.reshape(num_nodes, -1).max(
        axis=1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
