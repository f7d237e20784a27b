"""Gradient-boosted trees for many training subsets at once.

Validation and calibration fit the same learner on tens of overlapping subsets
of one table. Their trees grow side by side here: each level of each round is
one pass over the rows of all subsets, which sums residuals per subset, tree
node, feature and bin. The sums of a node meet in one task, which picks its
split; only the splits reach the driver.

A round fits a regression tree to the residuals of the log loss on a share of
the rows and gives each leaf a Newton step. Features are cut into `BINS`
quantile bins of the subset's own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 32
#: Rows summed by one task of a level, counted once for each subset that holds them.
ROWS_PER_TASK = 10_000
#: Rounds after which the rows keep their margins instead of walking the newer trees again.
ROUNDS_KEPT = 20


@dataclass(frozen=True)
class Block:
    """Rows of one task: their subset, binned features, label, hash and margin so far."""

    subset: np.ndarray
    bins: np.ndarray
    label: np.ndarray
    row: np.ndarray
    margin: np.ndarray


@dataclass(frozen=True)
class Round:
    """One tree per subset: rows whose bin of `feature` is above `cut` go right; leaves add `value`."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray | None = None


def _descend(block: Block, tree: Round, levels: int) -> np.ndarray:
    """Each row's place among the nodes `levels` below the root."""
    node, at = np.zeros(len(block.label), dtype=np.int64), np.arange(len(block.label))
    for _ in range(levels):
        right = block.bins[at, tree.feature[block.subset, node]] > tree.cut[block.subset, node]
        node = 2 * node + 1 + right
    return node - (2**levels - 1)


def _advance(block: Block, rounds: list[Round], depth: int) -> Block:
    """The block with the steps of `rounds` added to its margins."""
    margin = block.margin.copy()
    for tree in rounds:
        margin += tree.value[block.subset, _descend(block, tree, depth)]
    return replace(block, margin=margin)


def _drawn(row: np.ndarray, number: int, seed: int, share: float) -> np.ndarray:
    """Whether each row takes part in this round; the same on every machine and for every subset."""
    h = row ^ np.uint64((seed * 1_000_003 + number) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return (h >> np.uint64(11)) < share * 2**53


def _sums(block: Block, drawn: np.ndarray, tree: Round, level: int, subsets: int) -> np.ndarray:
    """Row count, residual and curvature per subset, node of `level`, feature and bin."""
    p = 1 / (1 + np.exp(-block.margin))
    features = block.bins.shape[1]
    node = block.subset * 2**level + _descend(block, tree, level)
    slot = ((node[:, None] * features + np.arange(features)) * BINS + block.bins)[drawn].ravel()
    size = subsets * 2**level * features * BINS
    weights = (np.ones(len(p)), block.label - p, p * (1 - p))
    return np.stack([np.bincount(slot, np.repeat(w[drawn], features), size) for w in weights]).reshape(
        3, subsets, 2**level, features, BINS)


def _splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and cut that lower the squared error most, per subset and node, and both sides' Newton steps.

    A node that can't be split sends all its rows to the left.
    """
    left = sums.cumsum(-1)
    right = left[..., -1:] - left
    valid = (left[0] > 0.5) & (right[0] > 0.5)
    gain = np.where(valid, left[1]**2 / np.maximum(left[0], 1) + right[1]**2 / np.maximum(right[0], 1), -1.0)
    flat = gain.reshape(*gain.shape[:2], -1)
    best = np.where(flat.max(-1) < 0, BINS - 1, flat.argmax(-1))
    steps = []
    for side in (left, right):
        residual, curvature = np.take_along_axis(side[1:].reshape(2, *flat.shape), best[None, ..., None], -1)[..., 0]
        steps.append(np.where(curvature > 1e-12, residual / np.maximum(curvature, 1e-12), 0.0))
    return best // BINS, best % BINS, np.stack(steps, -1)


class BoostedTrees:
    """Fitted trees of one subset; scores rows in Arrow batches."""

    name = "boosting"

    def __init__(self, features: list[str], start: float, feature: list, threshold: list, value: list):
        self.features = list(features)
        self.start = start
        self.trees = (feature, threshold, value)

    def _margin(self) -> Column:
        start, width = self.start, len(self.features)
        trees = [tuple(map(np.array, tree)) for tree in zip(*self.trees, strict=True)]

        @F.arrow_udf("double")
        def margin(rows: pa.Array) -> pa.Array:
            x = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            at, total = np.arange(len(x)), np.full(len(x), start)
            for feature, threshold, value in trees:
                node = np.zeros(len(x), dtype=np.int64)
                for _ in range(len(value).bit_length() - 1):
                    node = 2 * node + 1 + (x[at, feature[node]] > threshold[node])
                total += value[node - len(feature)]
            return pa.array(total)

        return margin(F.array(*[F.col(c).cast("double") for c in self.features]))

    def transform(self, df: DataFrame, prob: str | None = "p", score: str | None = None) -> DataFrame:
        """Add P(t1 wins) as `prob` and/or the margin as `score`; missing features count as low."""
        scored = df.withColumn("_margin", self._margin())
        adds = {prob: 1 / (1 + F.exp(-F.col("_margin"))), score: F.col("_margin")}
        return scored.select(*df.columns, *[value.alias(name) for name, value in adds.items() if name])


def _node_splits(blocks: RDD, sums: Callable[[Block], np.ndarray], subsets: int, nodes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`_splits` of what `sums` gives for all blocks, added in the order of the blocks."""

    def parts(number: int, held) -> Iterator[tuple]:
        for block in held:
            found = sums(block)
            for subset, node in np.ndindex(subsets, nodes):
                yield (subset, node), (number, found[:, subset, node])

    def split(parts) -> tuple:
        total = reduce(np.add, [part for _, part in sorted(parts, key=lambda part: part[0])])
        return tuple(found[0, 0] for found in _splits(total[:, None, None]))

    tasks = min(blocks.getNumPartitions(), subsets * nodes)
    best = dict(blocks.mapPartitionsWithIndex(parts).groupByKey(tasks).mapValues(split).collect())
    return tuple(np.array([[best[subset, node][i] for node in range(nodes)] for subset in range(subsets)]) for i in range(3))


def _quantiles(rows: DataFrame, width: int, subsets: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, and per subset the log odds of the label and the bins' upper ends (the last is infinite)."""
    shares = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    found = {r["subset"]: r for r in rows.groupBy("subset").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("won"),
        F.array(*[F.percentile_approx(F.col("x")[j], shares) for j in range(width)]).alias("ends")).collect()}
    if len(found) < subsets:
        raise ValueError("cannot fit boosted trees on an empty table")
    ordered = [found[i] for i in range(subsets)]
    n = np.array([r["n"] for r in ordered])
    won = np.clip([r["won"] for r in ordered], 0.5 / n, 1 - 0.5 / n)
    ends = np.pad(np.array([r["ends"] for r in ordered]), ((0, 0), (0, 0), (0, 1)), constant_values=np.inf)
    return int(n.sum()), np.log(won / (1 - won)), ends


def _block(rows, start: np.ndarray, ends: np.ndarray):
    """One `Block` of a partition's rows; none when it is empty."""
    rows = list(rows)
    if rows:
        subset, x, label, row = (np.array(c) for c in zip(*rows, strict=True))
        bins = np.stack([(ends[subset, j, :-1] < x[:, j, None]).sum(1) for j in range(x.shape[1])], 1)
        yield Block(subset, bins.astype(np.uint8), label, row.astype(np.int64).view(np.uint64), start[subset])


def fit_boosted(train: DataFrame, subsets: list[Column], params: dict, features: list[str],
                label: str = "label") -> list[BoostedTrees]:
    """Boosted trees for each subset of `train`, given as conditions on its rows (which have all features)."""
    depth, count = params["max_depth"], len(subsets)
    inside = F.array_compact(F.array(*[F.when(rows, F.lit(i)) for i, rows in enumerate(subsets)]))
    rows = train.select(F.explode(inside).alias("subset"), F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
                        F.col(label).cast("double").alias("label"), F.xxhash64(*features).alias("row"))
    n, start, ends = _quantiles(rows, len(features), count)
    blocks = rows.repartition(-(-n // ROWS_PER_TASK), "row").rdd.mapPartitions(lambda part: _block(part, start, ends)).persist()

    grown, recent = [], []
    for number in range(params["rounds"]):
        tree = Round(np.zeros((count, 0), np.int64), np.zeros((count, 0), np.int64))
        for level in range(depth):
            def level_sums(block, recent=tuple(recent), tree=tree, level=level, number=number):
                drawn = _drawn(block.row, number, params["seed"], params["subsample"])
                return _sums(_advance(block, recent, depth), drawn, tree, level, count)

            feature, cut, steps = _node_splits(blocks, level_sums, count, 2**level)
            tree = Round(np.hstack([tree.feature, feature]), np.hstack([tree.cut, cut]))
        recent.append(replace(tree, value=params["learning_rate"] * steps.reshape(count, -1)))
        grown.append(recent[-1])
        if len(recent) == ROUNDS_KEPT:
            older, blocks = blocks, blocks.map(lambda block, recent=tuple(recent): _advance(block, recent, depth)).persist()
            blocks.count()
            older.unpersist()
            recent = []
    blocks.unpersist()
    return [BoostedTrees(features, float(start[i]), [t.feature[i].tolist() for t in grown],
                         [ends[i, t.feature[i], t.cut[i]].tolist() for t in grown],
                         [t.value[i].tolist() for t in grown]) for i in range(count)]
