"""Logistic regressions for many training subsets at once.

Validation and calibration fit the same regression on tens of overlapping subsets of one
table. Their Newton steps are taken together: each step is one pass over the rows, which adds
up gradient and curvature per subset. Only these sums, whose size does not depend on the
number of rows, reach the driver, which solves for the steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows summed by one task.
ROWS_PER_TASK = 20_000
#: Coefficients are final once no step is longer than this.
TOLERANCE = 1e-10


@dataclass(frozen=True)
class LogisticModel:
    """A fitted regression: P(label) from the z-scores of `features`, or from their plain values."""

    features: list[str]
    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray
    intercept: float
    name: str = "logistic"

    def on_plain_values(self) -> tuple[np.ndarray, float]:
        """Weights and intercept for features that are not standardized."""
        weights = self.weights / self.deviations
        return weights, float(self.intercept - weights @ self.means)

    def transform(self, df: DataFrame, prob: str | None = "p", score: str | None = None) -> DataFrame:
        """Add P(t1 wins) as `prob` and/or the margin as `score`."""
        weights, intercept = self.on_plain_values()
        margin = sum((F.col(c) * float(w) for c, w in zip(self.features, weights, strict=True)), F.lit(intercept))
        adds = {prob: 1 / (1 + F.exp(-margin)), score: margin}
        return df.select("*", *[value.alias(name) for name, value in adds.items() if name])

    def coefficients(self) -> list[tuple[str, float]]:
        """(feature, coefficient) pairs and ('intercept', b)."""
        return [*zip(self.features, map(float, self.weights), strict=True), ("intercept", float(self.intercept))]


@dataclass(frozen=True)
class Block:
    """Rows of one task: features, label, and which subsets each row belongs to."""

    x: np.ndarray
    label: np.ndarray
    inside: np.ndarray

    def sums(self, of) -> np.ndarray:
        """What `of` gives for the rows of each subset, given its number, features and labels."""
        return np.stack([of(i, self.x[rows], self.label[rows]) for i, rows in enumerate(self.inside.T)])


def _block(rows):
    rows = list(rows)
    if rows:
        yield Block(*(np.array(c) for c in zip(*rows, strict=True)))


def _step_sums(x: np.ndarray, label: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Log loss, gradient and curvature of the summed log loss at `beta`, in one row."""
    margin = x @ beta
    p = 1 / (1 + np.exp(-margin))
    loss = np.logaddexp(0, margin).sum() - margin @ label
    return np.concatenate([[loss], x.T @ (p - label), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])


def fit_logistic(train: DataFrame, subsets: list[Column], C: float, features: list[str], label: str = "label",
                 standardize: bool = True) -> list[LogisticModel]:
    """For each subset of `train`, a condition on its rows, the weights with the least summed log loss + |w|^2 / 2C.

    Features are standardized with the subset's own means and population deviations (a zero one counts
    as 1); the intercept carries no penalty. If all labels of a subset are equal, the weights are 0 and
    the intercept is the log odds with half a row of the other label.
    """
    member = F.array(*[F.coalesce(rows, F.lit(False)) for rows in subsets])
    rows = train.select(F.array(*[F.col(c).cast("double") for c in features]), F.col(label).cast("double"), member)
    count = train.count()
    if not count:
        raise ValueError("cannot fit a logistic regression on an empty table")
    tasks = -(-count // ROWS_PER_TASK)
    blocks = rows.repartition(tasks, F.xxhash64(*features)).rdd.mapPartitions(_block).persist()
    total = lambda of: blocks.map(lambda block: block.sums(of)).treeReduce(np.add)
    width = len(features)

    n, won, *sums = total(lambda i, x, y: np.concatenate([[len(y), y.sum()], x.sum(0)])).T
    if not n.all():
        raise ValueError("cannot fit a logistic regression on an empty subset")
    means, deviations = np.zeros((len(subsets), width)), np.ones((len(subsets), width))
    if standardize:
        means = np.stack(sums, 1) / n[:, None]
        spread = np.sqrt(total(lambda i, x, y: ((x - means[i]) ** 2).sum(0)) / n[:, None])
        deviations = np.where(spread > 0, spread, 1.0)

    penalty = np.append(np.full(width, 1 / C), 0.0)
    mixed = (won > 0) & (won < n)
    odds = np.clip(won, 0.5, n - 0.5)
    beta = np.zeros((len(subsets), width + 1))
    beta[~mixed, -1] = np.log(odds / (n - odds))[~mixed]
    step, least = np.zeros_like(beta), np.full(len(subsets), np.inf)
    while True:
        tried = beta - step
        design = lambda i, x: np.column_stack([(x - means[i]) / deviations[i], np.ones(len(x))])
        found = total(lambda i, x, y, tried=tried: _step_sums(design(i, x), y, tried[i]))
        loss = found[:, 0] + (penalty * tried**2).sum(1) / 2
        better = loss <= least + 1e-12 * np.abs(loss)
        beta[better], least[better] = tried[better], loss[better]
        slope = found[:, 1:width + 2] + penalty * tried
        curvature = found[:, width + 2:].reshape(-1, width + 1, width + 1) + np.diag(penalty)
        for i in range(len(subsets)):  # a step that went too far is halved
            step[i] = (np.linalg.solve(curvature[i], slope[i]) if better[i] else step[i] / 2) if mixed[i] else 0.0
        if np.abs(step).max() < TOLERANCE:
            break
    blocks.unpersist()
    return [LogisticModel(list(features), means[i], deviations[i], beta[i, :-1], float(beta[i, -1])) for i in range(len(subsets))]
