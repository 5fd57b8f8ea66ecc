"""Gradient-boosted trees for a yes-or-no label, grown level by level on binned features.

Each tree follows the first and second derivatives of the log loss.  A level is one pass
over at most half of the rows, which adds up both for each node, feature and bin; the best
split of every node follows from these sums alone.

A model of up to ``task_rows`` rows is fitted by one task, which holds a few bytes for each
row and feature.  More rows stay spread over partitions, which add up their sums for each
level: a short Spark job each, so this takes longer for fewer rows.  Several models, such as
those of a cross-validation, are fitted at once.

Trees are complete: a node that isn't split sends all rows to its left child.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEPT, RESTART_AT = StorageLevel.MEMORY_AND_DISK, 50
#: Most combinations of bins that are added up together.
GROUP_CELLS = 256


@dataclass(frozen=True)
class TreeParams:
    trees: int = 400
    max_depth: int = 6
    learning_rate: float = 0.05
    row_subsample: float = 0.8
    feature_subsample: float = 0.8
    seed: int = 42
    #: Least second derivatives in a child, cost of a split, and penalties on the size of leaf values.
    min_child_weight: float = 3.0
    split_cost: float = 0.1
    l1: float = 0.05
    l2: float = 1.0
    bins: int = 256
    #: Rows that one task fits alone; a sample of ``max_rows`` is fitted if this is given.
    task_rows: int = 2_000_000
    max_rows: int | None = None


@dataclass(frozen=True)
class Trees:
    """For each tree its nodes' features, thresholds (above: right) and gains, and its leaves' values."""

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Of label 1 for each row."""
        margin = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while node[0] < len(feature) if len(x) else False:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            margin += value[node - len(feature)]
        return 1 / (1 + np.exp(-margin))

    def importances(self, n_features: int) -> np.ndarray:
        """Each feature's share of all gains."""
        total = np.bincount(self.feature.ravel(), weights=self.gain.ravel(), minlength=n_features)
        return total / total.sum() if total.any() else total


def _gain_terms(g: np.ndarray, h: np.ndarray, p: TreeParams) -> np.ndarray:
    return np.maximum(np.abs(g) - p.l1, 0) ** 2 / (h + p.l2)


class _Layout:
    """Which features are added up together.

    Features with few bins share a group, whose sums are taken for all combinations of
    their bins.  A pass over the rows then serves several features.
    """

    def __init__(self, cuts: list[np.ndarray]):
        self.sizes, self.groups = [len(c) + 1 for c in cuts], []
        for feature in sorted(range(len(cuts)), key=lambda f: -self.sizes[f]):
            for group in self.groups:
                if self.cells(group) * self.sizes[feature] <= GROUP_CELLS:
                    group.append(feature)
                    break
            else:
                self.groups.append([feature])

    def cells(self, group: list[int]) -> int:
        return math.prod(self.sizes[f] for f in group)

    def drawn(self, features: np.ndarray) -> list[int]:
        """Numbers of the groups with at least one of the features."""
        drawn = set(features.tolist())
        return [i for i, group in enumerate(self.groups) if not drawn.isdisjoint(group)]

    def codes(self, binned: np.ndarray) -> list[np.ndarray]:
        """For each group the rows' combinations of bins."""
        found = []
        for group in self.groups:
            code = np.zeros(binned.shape[1], np.uint16)
            for feature in group:
                code = code * np.uint16(self.sizes[feature]) + binned[feature]
            found.append(code)
        return found

    def up_to_bins(self, sums: np.ndarray, features: np.ndarray) -> np.ndarray:
        """From the sums of groups those of each feature, added up from its first bin to each bin."""
        found, start, wanted = {}, 0, features.tolist()
        for number in self.drawn(features):
            group = self.groups[number]
            end = start + self.cells(group)
            block = sums[:, :, start:end].reshape(*sums.shape[:2], *(self.sizes[f] for f in group))
            for axis, feature in enumerate(group, 2):
                if feature in wanted:
                    found[feature] = block.sum(tuple(i for i in range(2, block.ndim) if i != axis)).cumsum(2)
            start = end
        return np.concatenate([found[f] for f in wanted], axis=2)


class _Rows:
    """Some of the rows: for each feature their bins, and their labels, weights and margins."""

    def __init__(self, layout: _Layout, binned: np.ndarray, label: np.ndarray, weight: np.ndarray, number: int = 0):
        self.layout, self.binned, self.label, self.weight, self.number = layout, binned, label, weight, number
        self.codes, self.margin = layout.codes(binned), np.zeros(len(label))
        self._restart()

    def _restart(self) -> None:
        self.node, self.level = np.zeros(len(self.label), np.int64), 0

    def begin(self, tree: int, unit: float, p: TreeParams) -> _Rows:
        """Draw the rows for a tree, and take their derivatives in whole ``unit``s."""
        random, self.features = _drawn_features(tree, len(self.binned), p)
        random.bit_generator.advance(self.number << 40)  # other numbers for other rows
        self.used = random.random(len(self.label)) < p.row_subsample
        chance = 1 / (1 + np.exp(-self.margin))
        self.slopes = [np.rint(x * self.weight / unit) * unit for x in (chance - self.label, chance * (1 - chance))]
        return self

    def _descend(self, split: np.ndarray, level: int) -> None:
        """Send all rows to their nodes of a level, which are counted from the left."""
        count, rows = len(self.label), np.arange(len(self.label))
        for above in range(self.level, level):
            own = slice(2**above - 1, 2**(above + 1) - 1)
            start, last = split[0, own].astype(np.int64) * count, split[1, own].astype(np.int16)
            self.node = 2 * self.node + (self.binned.ravel().take(start.take(self.node) + rows) > last.take(self.node))
        self.level = level

    def sums(self, split: np.ndarray, level: int, counted: np.ndarray) -> np.ndarray:
        """Both derivatives added up over the ``counted`` nodes of a level, one of each parent, for each group's bins."""
        self._descend(split, level)
        rows = np.flatnonzero(self.used & counted.take(self.node))
        parent, parents, slopes = self.node[rows] >> 1, max(1, 2**level // 2), [x[rows] for x in self.slopes]
        found = []
        for number in self.layout.drawn(self.features):
            cells = self.layout.cells(self.layout.groups[number])
            at = parent * cells + self.codes[number][rows]
            found.append([np.bincount(at, x, parents * cells).reshape(parents, cells) for x in slopes])
        return np.concatenate(found, axis=2)

    def add(self, split: np.ndarray, value: np.ndarray, p: TreeParams) -> None:
        """Add a tree to the margins."""
        self._descend(split, p.max_depth)
        self.margin = self.margin + value[self.node]
        self._restart()


def _drawn_features(tree: int, count: int, p: TreeParams) -> tuple[np.random.Generator, np.ndarray]:
    random = np.random.default_rng([p.seed, tree])
    return random, np.sort(random.permutation(count)[:max(1, round(p.feature_subsample * count))])


def _grow(sums: Callable[[np.ndarray, int, np.ndarray], np.ndarray], layout: _Layout, features: np.ndarray,
          p: TreeParams) -> tuple[np.ndarray, np.ndarray]:
    """One tree: feature, last bin on the left and gain of its nodes, and leaf values.

    ``sums`` adds up the derivatives of all rows in some nodes, given the splits of the
    levels above.  Only the lighter child of each node is added up; the other has the rest.
    """
    split = np.zeros((3, 2**p.max_depth - 1))
    split[1] = p.bins
    feature_of = np.repeat(features, [layout.sizes[f] for f in features])
    bin_of = np.concatenate([np.arange(layout.sizes[f]) for f in features])
    held, counted = None, np.ones(1, bool)
    for level in range(p.max_depth):
        size, found = 2**level, sums(split, level, counted)
        if level:
            right = counted[1::2, None]
            found = np.stack([np.where(right, held - found, found), np.where(right, found, held - found)], axis=2)
        held = found.reshape(2, size, -1)
        left = layout.up_to_bins(held, features)
        whole = left[:, :, layout.sizes[features[0]] - 1, None]
        right = whole - left
        gain = (_gain_terms(*left, p) + _gain_terms(*right, p) - _gain_terms(*whole, p)) / 2 - p.split_cost
        gain[(left[1] < p.min_child_weight) | (right[1] < p.min_child_weight)] = 0
        nodes, best = np.arange(size), gain.argmax(1)
        good = gain[nodes, best] > 0
        here = slice(size - 1, 2 * size - 1)
        split[0, here] = feature_of[best]
        split[1, here] = np.where(good, bin_of[best], p.bins)
        split[2, here] = np.where(good, gain[nodes, best], 0)
        first = np.where(good, left[:, nodes, best], whole[:, :, 0])
        children = np.stack([first, whole[:, :, 0] - first], axis=2)
        lighter = children[1, :, 1] < children[1, :, 0]
        counted = np.stack([~lighter, lighter], axis=1).ravel()
    g, h = children.reshape(2, -1)
    return split, -np.sign(g) * np.maximum(np.abs(g) - p.l1, 0) / (h + p.l2) * p.learning_rate


def _binned(cuts: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    held = [[np.zeros((len(cuts), 0), np.uint8)], [np.zeros(0)], [np.zeros(0)]]
    for batch in batches:
        x = batch["x"].flatten().to_numpy().reshape(-1, len(cuts))
        held[0].append(np.stack([np.searchsorted(c, column).astype(np.uint8) for c, column in zip(cuts, x.T)]))
        held[1].append(batch["label"].to_numpy())
        held[2].append(batch["weight"].to_numpy())
    return np.concatenate(held[0], axis=1), np.concatenate(held[1]), np.concatenate(held[2])


def _train(cuts: list[np.ndarray], unit: float, p: TreeParams):
    """All trees in one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = _Layout(cuts)
        rows = _Rows(layout, *_binned(cuts, batches))
        for tree in range(p.trees):
            split, value = _grow(rows.begin(tree, unit, p).sums, layout, rows.features, p)
            rows.add(split, value, p)
            yield pa.RecordBatch.from_arrays([pa.array([tree]), *(pa.array([x.tolist()]) for x in (*split, value))],
                                             names=["tree", "feature", "last", "gain", "value"])

    return run


GROWN = "tree long, feature array<double>, last array<double>, gain array<double>, value array<double>"


def _train_together(rows: DataFrame, cuts: list[np.ndarray], unit: float, p: TreeParams) -> list[tuple[np.ndarray, np.ndarray]]:
    """All trees, each level from the sums of all partitions, which keep their rows and margins."""
    layout = _Layout(cuts)

    def parts(number: int, found: Iterator) -> Iterator[_Rows]:
        for binned, label, weight in found:
            yield _Rows(layout, np.frombuffer(binned, np.uint8).reshape(len(cuts), -1), np.frombuffer(label), np.frombuffer(weight), number)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in _binned(cuts, batches)], names=["binned", "label", "weight"])

    def with_trees(new: list, tree: int):
        def run(part: _Rows) -> _Rows:
            for split, value in new:
                part.add(split, value, p)
            return part.begin(tree, unit, p)
        return run

    base = rows.mapInArrow(pack, "binned binary, label binary, weight binary").rdd.mapPartitionsWithIndex(parts).persist(KEPT)
    state, trees = base, []
    for tree in range(p.trees):
        # now and then all trees are added to the first margins, so that a lost partition is soon made again
        anew = tree % RESTART_AT == 0
        before, state = state, (base if anew else state).map(with_trees(trees if anew else trees[-1:], tree)).persist(KEPT)

        def sums(split: np.ndarray, level: int, counted: np.ndarray) -> np.ndarray:
            return sum(state.map(lambda part: part.sums(split, level, counted)).collect())

        trees.append(_grow(sums, layout, _drawn_features(tree, len(cuts), p)[1], p))
        if before is not base:
            before.unpersist()
    state.unpersist()
    base.unpersist()
    return trees


SCHEMA = "tree long, feature array<long>, threshold array<double>, gain array<double>, value array<double>"


def fit_trees(rows: DataFrame, features: list[str], label: str, weight: str, order: str, params: TreeParams = TreeParams()) -> Trees:
    """Trees for the 0 or 1 in ``label``, from numeric ``features`` without nulls.

    ``order`` is a unique column; it makes reruns agree.
    """
    count, total = rows.agg(F.count(F.lit(1)), F.sum(weight)).first()
    if params.max_rows and count > params.max_rows:
        rows, count = rows.orderBy(F.xxhash64(order), order).limit(params.max_rows), params.max_rows
    steps = params.bins - 1
    quantiles = rows.approxQuantile(features, [i / steps for i in range(steps)], 1 / (8 * steps))
    cuts = [np.unique(q) for q in quantiles]
    # sums of so many whole units are exact in doubles, in whatever order they are added up
    unit = 2.0 ** (math.frexp(total or 1)[1] - 52)
    columns = [F.array(*[F.col(f).cast("double") for f in features]).alias("x"), F.col(label).cast("double").alias("label"),
               F.col(weight).cast("double").alias("weight")]
    if count <= params.task_rows:
        one = rows.repartition(1).sortWithinPartitions(order).select(*columns)
        found = [tuple(map(np.array, r[1:])) for r in sorted(one.mapInArrow(_train(cuts, unit, params), GROWN).collect())]
    else:
        parts = rows.repartition(-(-20 * count // params.task_rows), order).sortWithinPartitions(order).select(*columns)
        found = [(*split, value) for split, value in _train_together(parts, cuts, unit, params)]
    feature, last, gain, value = (np.array(x) for x in zip(*found))
    edges = np.full((len(cuts), params.bins + 1), np.inf)
    for i, c in enumerate(cuts):
        edges[i, :len(c)] = c
    feature = feature.astype(np.int64)
    return Trees(feature, edges[feature, last.astype(np.int64)], gain, value)


def save_trees(spark: SparkSession, trees: Trees, path: str) -> None:
    rows = [(i, *(x[i].tolist() for x in (trees.feature, trees.threshold, trees.gain, trees.value))) for i in range(len(trees.value))]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_trees(spark: SparkSession, path: str) -> Trees:
    found = sorted(spark.read.parquet(path).collect())  # a row for each tree
    return Trees(*(np.array([r[i] for r in found]) for i in range(1, 5)))


def probability(trees: Trees, features: list[str]) -> Column:
    """The probability of label 1 as a column."""
    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(trees.probability(np.stack([c.to_numpy(float) for c in columns], axis=1)))

    return score(*features)
