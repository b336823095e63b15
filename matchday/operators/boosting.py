"""Boosted regression trees for several targets over the same rows.

Every partition is one block of rows whose features are numbered by value range. For each level of a
round's trees the blocks are summed up by target, node, feature and range; the sums of all blocks
decide the splits. Trees are complete: a node that isn't worth a split sends every row to the left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.session import checkpoint_dir

RANGES = 32
QUANTILES = 1000
KEPT = StorageLevel.MEMORY_AND_DISK
# The scores depend on all trees before; a checkpoint after so many rounds keeps their lineage short.
CHECKPOINT_ROUNDS = 20
STORED_TREES = "model string, round int, feature array<int>, cut array<double>, gain array<double>, value array<double>"

Block = tuple[np.ndarray, np.ndarray, np.ndarray]  # value ranges, targets, scores


@dataclass
class Trees:
    """The trees of one target, a row each: splits from the root down, and the leaves' weighted values."""
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Sum of all trees for each row of features."""
        splits, node = np.unique(np.stack([self.feature.ravel(), self.cut.ravel()]), axis=1, return_inverse=True)
        columns, depth = np.ascontiguousarray(x.T), self.value.shape[1].bit_length() - 1
        # Trees share few splits, so all rows are tried against each split once. Eight rows share a byte.
        right = np.array([np.packbits(columns[int(feature)] > cut) for feature, cut in splits.T])
        total = np.zeros(len(x))
        for tree, value in zip(node.reshape(self.feature.shape), self.value):
            turns = np.zeros((0, 2 ** depth, right.shape[1]), np.uint8)
            for level in reversed(range(depth)):
                here = right[tree[2 ** level - 1:2 ** (level + 1) - 1]]
                low, high = turns[:, ::2], turns[:, 1::2]
                turns = np.concatenate([here[None], low ^ ((low ^ high) & here)])
            leaf = np.zeros(len(x), np.uint32)
            for turn in np.unpackbits(turns[:, 0], axis=1, count=len(x)):
                leaf = 2 * leaf + turn
            total += value[leaf]
        return total

    def importances(self, width: int) -> np.ndarray:
        """Each feature's share of what all splits gained."""
        gained = np.bincount(self.feature.ravel(), self.gain.ravel(), minlength=width)
        return gained / (gained.sum() or 1.0)


def save(spark: SparkSession, models: dict[str, Trees], path: str) -> None:
    """Write the trees of all models to a new folder."""
    rows = [(name, i, *(part.tolist() for part in tree)) for name, m in models.items()
            for i, tree in enumerate(zip(m.feature, m.cut, m.gain, m.value))]
    spark.createDataFrame(rows, STORED_TREES).coalesce(1).write.parquet(path)


def load(spark: SparkSession, path: str) -> dict[str, Trees]:
    """Read the models written by save."""
    found: dict[str, list] = {}
    for row in sorted(spark.read.schema(STORED_TREES).parquet(path).collect()):
        found.setdefault(row["model"], []).append(row)
    return {model: Trees(*(np.array([r[name] for r in rows]) for name in ("feature", "cut", "gain", "value")))
            for model, rows in found.items()}


def nodes(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, level: int) -> np.ndarray:
    """The node of a tree's level, counted from the left, that each row of x falls into."""
    row, at = np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
    for _ in range(level):
        at = 2 * at + 1 + (x[row, feature[at]] > cut[at])
    return at - (2 ** level - 1)


def value_borders(values: list[float]) -> np.ndarray:
    """Borders between a feature's value ranges, from its quantiles; the rest of the row is infinite."""
    known = np.unique(values)
    middle = (known[:-1] + known[1:]) / 2
    if len(middle) >= RANGES:
        even = np.searchsorted(known, np.array(values)[np.arange(1, RANGES) * (len(values) - 1) // RANGES])
        middle = middle[np.unique(even[even < len(middle)])]
    return np.concatenate([middle, np.full(RANGES + 1 - len(middle), np.inf)])


def _block(rows: Iterator, borders: np.ndarray) -> Iterator[Block]:
    rows = list(rows)
    if rows:
        x, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        ranges = np.column_stack([np.searchsorted(b, c) for b, c in zip(borders, x.T)])
        yield np.asfortranarray(np.minimum(ranges, RANGES - 1), np.uint8), y, np.zeros(y.shape)


def _residuals(y: np.ndarray, score: np.ndarray, classes: bool) -> np.ndarray:
    """Negative gradient of the log loss (targets -1 and 1) or of the squared error."""
    return 4 * y / (1 + np.exp(2 * y * score)) if classes else 2 * (y - score)


def _sums(block: Block, feature: np.ndarray, cut: np.ndarray, level: int, classes: bool, first: bool) -> np.ndarray:
    """Number of rows and sum of what is to be learnt, by target, node, feature and value range."""
    x, y, score = block
    learn = y if first else _residuals(y, score, classes)
    shape = (2 ** level, RANGES)
    out = np.empty((y.shape[1], shape[0], x.shape[1], RANGES, 2))
    for k in range(y.shape[1]):
        node, own = nodes(x, feature[k], cut[k], level) * RANGES, np.ascontiguousarray(learn[:, k])
        for i in range(x.shape[1]):
            at = node + x[:, i]
            out[k, :, i, :, 0] = np.bincount(at, minlength=np.prod(shape)).reshape(shape)
            out[k, :, i, :, 1] = np.bincount(at, own, np.prod(shape)).reshape(shape)
    return out


def _best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per target and node: the feature and last range to the left that lower the variance most, the gain, both means."""
    n, s = np.moveaxis(sums.cumsum(axis=-2), -1, 0)
    rest_n, rest_s = n[..., -1:] - n, s[..., -1:] - s
    square = lambda total, count: total ** 2 / np.maximum(count, 1)
    whole = square(s[..., -1:], n[..., -1:])
    gain = np.where((n > 0) & (rest_n > 0), square(s, n) + square(rest_s, rest_n) - whole, 0.0)
    flat = lambda a: a.reshape(*a.shape[:-2], -1)
    best = flat(gain).argmax(axis=-1)[..., None]
    most = np.take_along_axis(flat(gain), best, -1)[..., 0]
    # What rounding leaves over is no gain.
    split = most > 1e-12 * (1 + whole[..., 0, 0])
    best = np.where(split[..., None], best, RANGES - 1)
    mean = [np.take_along_axis(flat(total / np.maximum(count, 1)), best, -1)[..., 0]
            for total, count in ((s, n), (rest_s, rest_n))]
    feature, last = np.divmod(best[..., 0], RANGES)
    return feature, np.where(split, last, RANGES), np.where(split, most, 0.0), np.stack(mean, axis=-1)


def _with_trees(block: Block, feature: np.ndarray, cut: np.ndarray, value: np.ndarray) -> Block:
    x, y, score = block
    level = value.shape[1].bit_length() - 1
    return x, y, score + np.column_stack([v[nodes(x, f, c, level)] for f, c, v in zip(feature, cut, value)])


class Held:
    """One block of rows within a task."""

    def __init__(self, block: Block):
        self.block = block

    def total(self, sums: Callable[[Block], np.ndarray]) -> np.ndarray:
        """The sums of the block."""
        return sums(self.block)

    def update(self, change: Callable[[Block], Block]) -> None:
        """Change the block's scores."""
        self.block = change(self.block)


class Spread:
    """Blocks of rows in many partitions; every total is a Spark job."""

    def __init__(self, blocks: RDD, spark: SparkSession):
        self.blocks, self.spark, self.before, self.rounds = blocks.persist(KEPT), spark, None, 0

    def total(self, sums: Callable[[Block], np.ndarray]) -> np.ndarray:
        """The sums of all blocks."""
        out = self.blocks.map(sums).treeReduce(np.add)
        if self.before is not None:
            self.before.unpersist()
            self.before = None
        return out

    def update(self, change: Callable[[Block], Block]) -> None:
        """Change the scores of all blocks, when they are next read."""
        self.before, self.blocks = self.blocks, self.blocks.map(change).persist(KEPT)
        self.rounds += 1
        if self.rounds % CHECKPOINT_ROUNDS == 0:
            if checkpoint_dir(self.spark):
                self.blocks.checkpoint()
            else:
                self.blocks.localCheckpoint()


def grow(rows: Held | Spread, borders: np.ndarray, targets: int, classes: bool, maxIter: int, maxDepth: int,
         stepSize: float) -> list[Trees]:
    """Grow the trees of all targets, level by level."""
    grown = []
    for step in range(maxIter):
        feature, cut, gain = np.zeros((targets, 0), int), np.zeros((targets, 0), int), np.zeros((targets, 0))
        for level in range(maxDepth):
            *split, means = _best_splits(rows.total(partial(
                _sums, feature=feature, cut=cut, level=level, classes=classes, first=step == 0)))
            feature, cut, gain = (np.concatenate(both, axis=1) for both in zip((feature, cut, gain), split))
        value = means.reshape(targets, -1) * (stepSize if step else 1.0)
        grown.append((feature, borders[feature, cut], gain, value))
        if step < maxIter - 1:
            rows.update(partial(_with_trees, feature=feature, cut=cut, value=value))
    return [Trees(*(np.stack([tree[part][k] for tree in grown]) for part in range(4))) for k in range(targets)]


def _by_target(block: Block) -> Iterator[tuple[int, Block]]:
    x, y, score = block
    for k in range(y.shape[1]):
        yield k, (x, y[:, k:k + 1], score[:, k:k + 1])


def fit(rows: DataFrame, width: int, targets: int, classes: bool, **size: float) -> list[Trees]:
    """One set of trees per target. `rows` has two arrays: `width` features, and `targets` values to learn.

    With `classes` the targets are -1 or 1 and twice a score is the log odds of 1. The first tree learns the
    targets themselves and counts in full; each later one learns what is left, and counts `stepSize`.
    Rows in several partitions take one Spark job per tree level. Rows in a single one need no sums from
    elsewhere, so there each target is a task that grows all its trees.
    """
    columns = [F.col(rows.columns[0])[i].alias(f"x{i}") for i in range(width)]
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    quantiles = rows.select(columns).approxQuantile([f"x{i}" for i in range(width)], shares, 0.5 / QUANTILES)
    if not all(quantiles):
        raise ValueError("there are no rows to train on")
    borders = np.stack([value_borders(q) for q in quantiles])
    blocks = rows.rdd.mapPartitions(partial(_block, borders=borders))
    if blocks.getNumPartitions() > 1:
        spread = Spread(blocks, rows.sparkSession)
        trees = grow(spread, borders, targets, classes, **size)
        spread.blocks.unpersist()
        return trees
    alone = blocks.flatMap(_by_target).partitionBy(targets, int)
    found = alone.mapValues(lambda block: grow(Held(block), borders, 1, classes, **size)[0]).collectAsMap()
    return [found[k] for k in range(targets)]


def scores(trees: list[Trees], features: list[Column], stats: list[tuple[float, float]]) -> Column:
    """An array with the score of each set of trees, from features and the mean and deviation that scale each."""
    mean, deviation = np.array(stats, dtype=np.float64).T

    @F.pandas_udf("array<double>")
    def scored(*x: pd.Series) -> pd.Series:
        table = (np.column_stack(x).astype(np.float64) - mean) / deviation
        if np.isnan(table).any():
            raise ValueError("a feature is missing or not a number")
        return pd.Series(list(np.column_stack([t.score(table) for t in trees])))

    return scored(*features)
