"""Small gradient-boosted trees, trained on a bounded sample and applied during a scan.

A model consists of three arrays, so candidates can be scored in the task that generates them,
which avoids joining the scores back to the texts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

BINS = 64
LEARNING_RATE = 0.3
L2_REGULARIZATION = 1.0
CALIBRATION_STEPS = 50


def bounded_sample(df: DataFrame, n_rows: int, max_rows: int, key: Column) -> pa.Table:
    """Sample up to `max_rows` of the `n_rows` in `df` by hashing `key`, so the result is independent of partitioning."""
    normalized_hash = xxhash64(key) / 2.0**64 + 0.5
    candidates = df.filter(normalized_hash <= (1.2 * max_rows + 50) / max(n_rows, 1))
    return candidates.orderBy(normalized_hash, *df.columns).limit(max_rows).toArrow()


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    Node `n` branches to `2n + 1` if its feature value exceeds its threshold, and to `2n` otherwise.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, examples: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
    ) -> BoostedTrees:
        """Fit binned features using Newton boosting with logistic loss. `base` is the log-odds of the labels."""
        shape = (n_trees, 1 << depth)
        base = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        model = cls(base, np.zeros(shape, int), np.zeros(shape), np.zeros(shape))
        if not len(labels):
            return model
        edges = _compute_bin_edges(examples)
        bins = np.array(
            [
                np.searchsorted(col_edges, column)
                for col_edges, column in zip(edges, examples.T)
            ]
        )
        row_indices = np.arange(len(labels))
        log_odds = np.full(len(labels), base)
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            predicted, nodes = logistic(log_odds), np.zeros(len(labels), int)
            residuals, hessians = labels - predicted, predicted * (1 - predicted)
            for width in 1 << np.arange(depth):
                feature, edge = _find_best_splits(
                    bins, nodes, width, residuals, hessians
                )
                features[width : 2 * width], thresholds[width : 2 * width] = (
                    feature,
                    edges[feature, edge],
                )
                nodes = 2 * nodes + (bins[feature[nodes], row_indices] > edge[nodes])
            residual_sum, hessian_sum = (
                np.bincount(nodes, values, len(leaves))
                for values in (residuals, hessians)
            )
            leaves[:] = LEARNING_RATE * residual_sum / (hessian_sum + L2_REGULARIZATION)
            log_odds += leaves[nodes]
        return model

    def log_odds(self, examples: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(examples))
        logits = np.full(len(examples), self.base)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(examples), int)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    examples[row_indices, features[nodes]] > thresholds[nodes]
                )
            logits += leaves[nodes - len(leaves)]
        return logits

    def calibrated(self, examples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy of the model calibrated on held-out examples using Platt scaling (Platt, 1999)."""
        n_positive = labels.sum()
        n_negative = (1 - labels).sum()
        targets = np.where(
            labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([self.log_odds(examples), np.ones(len(labels))])
        coef = np.zeros(2)
        for _ in range(CALIBRATION_STEPS):
            predicted = logistic(inputs @ coef)
            hessian = inputs.T * (predicted * (1 - predicted)) @ inputs + np.eye(2)
            coef += np.linalg.solve(hessian, inputs.T @ (targets - predicted))
        return replace(
            self, base=coef[0] * self.base + coef[1], leaves=coef[0] * self.leaves
        )


def _compute_bin_edges(examples: np.ndarray) -> np.ndarray:
    """Combine each feature's quantiles with evenly spaced edges, so that gaps between classes also contain edges."""
    quantiles = np.quantile(examples, np.linspace(0, 1, BINS // 2), axis=0)
    return np.sort(
        [*quantiles, *np.linspace(quantiles[0], quantiles[-1], BINS // 2)], axis=0
    ).T


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain feature and bin edge. If edges tie, as in a gap, choose the middle one."""
    histogram_indices = bins + nodes * BINS
    residual_sum, hessian_sum = (
        np.array(
            [np.bincount(idx, values, n_nodes * BINS) for idx in histogram_indices]
        )
        .reshape(-1, n_nodes, BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gains = residual_sum**2 / (hessian_sum + L2_REGULARIZATION)
    gains += (residual_sum[..., -1:] - residual_sum) ** 2 / (
        hessian_sum[..., -1:] - hessian_sum + L2_REGULARIZATION
    )
    feature = gains.max(axis=2).argmax(axis=0)
    gains = gains[feature, np.arange(n_nodes)]
    ties = (gains == gains.max(axis=1, keepdims=True)).cumsum(axis=1)
    return feature, (2 * ties > ties[:, -1:]).argmax(axis=1)
