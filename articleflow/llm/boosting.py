"""Gradient-boosted trees for the logistic loss (Friedman 2001), with isotonic calibration (Zadrozny and Elkan 2002)."""

from dataclasses import dataclass

import numpy as np

NUM_TREES = 60
TREE_DEPTH = 3
LEARNING_RATE = 0.2
NUM_THRESHOLDS = 31
# Added to each leaf's Hessian sum, which shrinks the values of leaves with few samples.
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. The root is node 1; node n has children 2n and 2n + 1."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        tree_idx = np.arange(len(self.leaves))
        num_leaves = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(tree_idx)), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[tree_idx, nodes])
        return self.base + self.leaves[tree_idx, nodes - num_leaves].sum(axis=1)


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return ascending split thresholds chosen from midpoints of adjacent distinct values, padded with infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    thresholds = midpoints[
        np.linspace(0, len(midpoints) - 1, min(NUM_THRESHOLDS, len(midpoints))).astype(
            int
        )
    ]
    return np.append(thresholds, np.full(NUM_THRESHOLDS + 1 - len(thresholds), np.inf))


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = NUM_TREES,
    depth: int = TREE_DEPTH,
) -> BoostedTrees:
    """Grow each tree level-wise from gradient and Hessian histograms, setting leaf values with a Newton step."""
    candidates = np.array([_candidate_thresholds(column) for column in samples.T])
    bins = np.array(
        [
            np.searchsorted(thresholds, column)
            for thresholds, column in zip(candidates, samples.T)
        ]
    )
    base_score = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    num_leaves = 1 << depth
    model = BoostedTrees(
        base_score,
        np.zeros((num_trees, num_leaves), np.int64),
        np.zeros((num_trees, num_leaves)),
        np.zeros((num_trees, num_leaves)),
    )
    log_odds = np.full(len(samples), base_score)
    num_bins = NUM_THRESHOLDS + 1
    for tree in range(num_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals, hessians, node_idx = (
            labels - probs,
            probs * (1 - probs),
            np.zeros(len(samples), np.int64),
        )
        for num_nodes in (1 << level for level in range(depth)):
            hist_idx = node_idx * num_bins + bins
            histograms = [
                [np.bincount(idx, weights, num_nodes * num_bins) for idx in hist_idx]
                for weights in (residuals, hessians)
            ]
            left_sums = np.reshape(
                histograms, (2, len(bins), num_nodes, num_bins)
            ).cumsum(axis=3)
            gain = sum(
                side[0] ** 2 / (side[1] + L2_REGULARIZATION)
                for side in (left_sums, left_sums[..., -1:] - left_sums)
            )
            split_feature, split_bin = np.divmod(
                gain.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), num_bins
            )
            model.features[tree, num_nodes : 2 * num_nodes] = split_feature
            model.thresholds[tree, num_nodes : 2 * num_nodes] = candidates[
                split_feature, split_bin
            ]
            node_idx = 2 * node_idx + (
                bins[split_feature[node_idx], np.arange(len(samples))]
                > split_bin[node_idx]
            )
        newton_step = np.bincount(node_idx, residuals, num_leaves) / (
            np.bincount(node_idx, hessians, num_leaves) + L2_REGULARIZATION
        )
        model.leaves[tree] = LEARNING_RATE * newton_step
        log_odds += model.leaves[tree, node_idx]
    return model


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from raw scores to probabilities."""

    scores: np.ndarray
    chances: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit isotonic regression with the pool adjacent violators algorithm. Empty input maps every score to zero."""
    distinct, score_idx, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for score, count, positives in zip(
        distinct.tolist(), counts.tolist(), np.bincount(score_idx, labels).tolist()
    ):
        min_score = score
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            min_score, _, pooled_count, pooled_positives = pools.pop()
            count = count + pooled_count
            positives = positives + pooled_positives
        pools.append((min_score, score, count, positives))
    pooled = np.array(pools or [(0.0, 0.0, 1, 0.0)])
    return Calibration(pooled[:, :2].ravel(), np.repeat(pooled[:, 3] / pooled[:, 2], 2))
