"""Gradient-boosted trees (Friedman, 2001) with isotonic calibration, for a bounded sample."""

from dataclasses import dataclass
from typing import Self

import numpy as np

NUM_TREES = 40
TREE_DEPTH = 3
LEARNING_RATE = 0.3

_NUM_BINS = 64
_L2 = 1.0

# Weight of the raw probability, blended in to preserve ranking where the calibration curve is flat.
_RAW_SHARE = 1e-3


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row in heap order. Leaves sum to log-odds.

    Predictions are non-decreasing in every feature, which prevents overfitting to a few mislabeled
    samples.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, samples: np.ndarray, labels: np.ndarray) -> Self:
        """Minimize the logistic loss using Newton steps over feature histograms."""
        bin_edges = np.stack([_cuts(column) for column in samples.T])
        bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins, trees = np.full(len(labels), base), []
        for _ in range(NUM_TREES):
            probs = _sigmoid(margins)
            features, splits, leaves, leaf_ids = _grow_tree(
                bins, labels - probs, probs * (1 - probs)
            )
            margins += leaves[leaf_ids]
            trees.append((features, bin_edges[features, splits], leaves))
        return cls(base, *map(np.stack, zip(*trees)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        total = np.full(len(samples), self.base)
        row_idx = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(samples), int)
            for _ in range(TREE_DEPTH):
                node = (
                    2 * node + 1 + (samples[row_idx, features[node]] > thresholds[node])
                )
            total += leaves[node - len(features)]
        return total


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees with an isotonic curve that maps margins to observed positive rates."""

    trees: BoostedTrees
    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, in_first_fold: np.ndarray
    ) -> Self:
        """Fit the trees on all samples and calibrate on out-of-fold margins from two folds."""
        oof_margins = np.zeros(len(labels))
        for fold in (in_first_fold, ~in_first_fold):
            oof_margins[fold] = BoostedTrees.fit(samples[~fold], labels[~fold]).margins(
                samples[fold]
            )
        return cls(
            BoostedTrees.fit(samples, labels), *isotonic_curve(oof_margins, labels)
        )

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        margins = self.trees.margins(samples)
        calibrated = np.interp(margins, self.margins, self.shares)
        return (1 - _RAW_SHARE) * calibrated + _RAW_SHARE * _sigmoid(margins)


def isotonic_curve(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return isotonic regression knots (pool adjacent violators). Empty input gives a constant 0."""
    values, group_ids, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for high, total, count in zip(values, np.bincount(group_ids, labels), counts):
        low = high
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            low, _, prev_total, prev_count = pools.pop()
            total, count = total + prev_total, count + prev_count
        pools.append((low, high, total, count))
    knots = {
        bound: total / count
        for low, high, total, count in pools
        for bound in (low, high)
    }
    knots = knots or {0.0: 0.0}
    return np.array(list(knots)), np.array(list(knots.values()))


def _cuts(values: np.ndarray) -> np.ndarray:
    """Return bin edges: evenly sampled midpoints of adjacent distinct values, ending in infinity."""
    distinct = np.unique(values).astype(float)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit one tree and return its split features, split bins, leaf values and each row's leaf."""
    row_idx = np.arange(len(residuals))
    node = np.zeros(len(row_idx), int)
    features = []
    splits = []
    low = np.array([-np.inf])
    high = np.array([np.inf])
    for depth in range(TREE_DEPTH):
        nodes, hist_indices = np.arange(1 << depth), bins + node * _NUM_BINS
        resid_sum, hess_sum = (
            _split_sums(hist_indices, x, len(nodes)) for x in (residuals, hessians)
        )
        values = np.clip(
            resid_sum / (hess_sum + _L2), low[:, None, None], high[:, None, None]
        )
        gains = (values * (2 * resid_sum - values * (hess_sum + _L2))).sum(axis=0)
        # Splitting on the last bin sends every row left, so a node can always remain unsplit.
        values[1, ..., -1] = values[0, ..., -1]
        gains[values[0] > values[1]] = -np.inf
        feature, split = np.divmod(
            gains.reshape(len(nodes), -1).argmax(axis=1), _NUM_BINS
        )
        node = 2 * node + (bins[feature[node], row_idx] > split[node])
        features.append(feature)
        splits.append(split)
        child_values = values[:, nodes, feature, split]
        mid = child_values.mean(axis=0)
        low = np.column_stack([low, mid]).ravel()
        high = np.column_stack([mid, high]).ravel()
    leaves = LEARNING_RATE * child_values.T.ravel()
    return np.concatenate(features), np.concatenate(splits), leaves, node


def _split_sums(
    hist_indices: np.ndarray, values: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Sum ``values`` on each side of every candidate split, indexed by (side, node, feature, bin)."""
    sums = [
        np.bincount(idx, values, num_nodes * _NUM_BINS).reshape(num_nodes, _NUM_BINS)
        for idx in hist_indices
    ]
    left = np.stack(sums, axis=1).cumsum(axis=2)
    return np.stack([left, left[..., -1:] - left])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
