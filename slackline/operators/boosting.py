"""Boosted regression trees for rows in which few of many features are known.

A wide row has two features for each predecessor slot that any task uses, but
most tasks have one or two predecessors.  Only values other than 0 are stored
and counted; what is missing from a node's total has the value 0.  So the work
of a round grows with the number of dependency edges, not with rows times
slots.

Each Spark partition keeps its rows as one block of arrays, in which the rows
of a value range lie side by side.  A job adds up the rows of tree nodes by
feature and value range; the driver sees these sums, never rows.

A job costs more time than its sums, and a tree needs one for each level.  So
the trees of the next rounds grow side by side, each one level behind the one
before it, and every job serves them all.  Their splits are chosen by what was
missing at that job.  The values of a tree's leaves are only set in its own
round, by what all earlier trees have left: a round takes one job, and every
tree corrects the whole of its forerunners.

The fitted trees are an MLlib ``GBTRegressionModel`` and follow its rules: the
first tree is fitted to the labels, each later one to twice what is still
missing and weighted by the learning rate.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slackline.session import checkpoint_root

ROWS_PER_BLOCK = (50_000, 500_000)  # fewer don't pay for a task, more take too much memory
ROUNDS_PER_STATE = 5  # after so many, predictions are kept instead of made anew by each job
ROUNDS_PER_CHECKPOINT = 30


@dataclass(frozen=True)
class Bins:
    """The value ranges of all features, numbered through from feature to feature."""

    limits: list[np.ndarray]  # of each feature, the upper limits of its ranges but the last
    first: np.ndarray  # the first range of each feature
    feature: np.ndarray  # the feature of each range
    zero: np.ndarray  # the range of each feature that holds 0


@dataclass(frozen=True)
class Tree:
    """Nodes as arrays; ``left`` is -1 for leaves, and a right child follows its left one."""

    left: np.ndarray
    feature: np.ndarray
    cut: np.ndarray  # the last range that goes left
    zero_left: np.ndarray  # whether rows without the feature go left
    value: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True)
class Block:
    """Rows of one partition: labels, predictions so far, and which rows are in each value range."""

    part: int
    label: np.ndarray
    trains: np.ndarray
    row: np.ndarray  # the rows of the first range, then those of the second, and so on
    sizes: np.ndarray  # how many rows each range has
    guess: np.ndarray
    round: int = 0

    @property
    def target(self) -> np.ndarray:
        return 2 * (self.label - self.guess) if self.round else self.label

    def used(self, seed: int, share: float, round_: int) -> np.ndarray:
        """Training rows that a round looks at."""
        if share >= 1:
            return self.trains
        return self.trains & (np.random.default_rng([seed, round_, self.part]).random(len(self.trains)) < share)


@dataclass
class Growing:
    """A tree that is not finished: its nodes so far, and those whose sums the next job brings."""

    round: int
    nodes: list[list]
    open: list[int]
    depth: int = 0

    @property
    def tree(self) -> Tree:
        return Tree(*map(np.array, zip(*self.nodes)))


def dealt(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows dealt over the cores by key, in an order that does not depend on the input's."""
    count, (few, many) = rows.count(), ROWS_PER_BLOCK
    parts = max(min(rows.sparkSession.sparkContext.defaultParallelism, count // few + 1), count // many + 1)
    return rows.repartition(parts, *key).sortWithinPartitions(*key)


def value_ranges(rows: DataFrame, width: int, most: int) -> Bins:
    """At most ``most`` ranges per feature: one for each value if they suffice, else with equally many values each."""
    values = rows.select(F.explode(F.arrays_zip("feature", "value")).alias("v")).select("v.*").distinct()
    steps = [k / (most - 1) for k in range(1, most)]
    found = dict(values.groupBy("feature").agg(F.percentile_approx("value", steps, 10_000)).collect())
    known = [np.unique([0.0, *found.get(k, [])]) for k in range(width)]
    limits = [(v[:-1] + v[1:]) / 2 for v in known]
    sizes = np.array([len(v) for v in known])
    first = np.cumsum(sizes) - sizes
    zero = first + [np.searchsorted(x, 0.0) for x in limits]
    return Bins(limits, first, np.repeat(np.arange(width), sizes), zero)


def _to_block(batches: Iterator[pa.RecordBatch], bins: Bins) -> Iterator[pa.RecordBatch]:
    columns, start = [], 0
    for batch in batches:
        label, trains, feature, value = (batch.column(name) for name in ("label", "trains", "feature", "value"))
        sizes = np.diff(feature.offsets.to_numpy())
        row = np.repeat(np.arange(start, start + len(label), dtype=np.int32), sizes)
        columns.append((label.to_numpy(), trains.to_numpy(zero_copy_only=False), row, feature.flatten().to_numpy(), value.flatten().to_numpy()))
        start += len(label)
    if not columns:
        return
    label, trains, row, feature, value = map(np.concatenate, zip(*columns))
    code = np.empty(len(row), np.int32)
    order = np.argsort(feature, kind="stable")
    ends = np.searchsorted(feature[order], np.arange(len(bins.limits) + 1))
    for k in np.unique(feature):
        own = order[ends[k] : ends[k + 1]]
        code[own] = bins.first[k] + np.searchsorted(bins.limits[k], value[own])
    row, sizes = row[np.argsort(code, kind="stable")], np.bincount(code, minlength=len(bins.feature))
    yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps((label, trains, row, sizes))], pa.binary())})


def _first_state(part: int, rows: Iterator) -> Iterator[Block]:
    for r in rows:
        label, *others = pickle.loads(r.block)
        yield Block(part, label, *others, np.zeros(len(label)))


def _codes(block: Block, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every row the ranges of ``features``, counted from 1 in each feature; 0 where it is not known."""
    ends = np.concatenate([[0], np.cumsum(block.sizes)])
    stops = np.append(first[1:], len(block.sizes))[features]
    most = int((stops - first[features]).max(initial=0))
    codes = np.zeros((len(block.label), len(features)), np.min_scalar_type(most))
    for k, (start, stop) in enumerate(zip(first[features], stops)):
        codes[block.row[ends[start] : ends[stop]], k] = np.repeat(np.arange(1, stop - start + 1), block.sizes[start:stop])
    return codes


def _leaves(block: Block, tree: Tree, first: np.ndarray, known: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """The node that each row has reached; ``first`` holds the first range of each feature.

    ``known`` holds features, in order, and their ``_codes``, if these are at hand.
    """
    inner = tree.left >= 0
    node = np.zeros(len(block.label), np.intp)
    if not inner.any():
        return node
    if known is None:
        features = np.unique(tree.feature[inner])
        known = features, _codes(block, features, first)
    features, codes = known
    # where each code leads from each node; a leaf leads to itself
    code = np.arange(int(codes.max(initial=0)) + 1)
    right = np.where(code == 0, ~tree.zero_left[:, None], code > (tree.cut - first[tree.feature] + 1)[:, None])
    leads = np.where(inner[:, None], tree.left[:, None] + right, np.arange(len(inner))[:, None]).astype(np.intp).ravel()
    column = np.where(inner, np.searchsorted(features, tree.feature), 0)
    start, codes, level = np.arange(len(node)) * codes.shape[1], codes.ravel(), np.array([0])
    while len(level := level[inner[level]]):
        node = leads.take(node * len(code) + codes.take(start + column.take(node)))
        level = np.concatenate([tree.left[level], tree.left[level] + 1])
    return node


def _features(trees: list[Tree]) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, int), *(t.feature[t.left >= 0] for t in trees)]))


def _next_state(block: Block, trees: list[Tree], weights: list[float], first: np.ndarray, known: tuple | None = None) -> Block:
    """The block after further rounds."""
    guess = block.guess.copy()
    if trees and known is None:
        features = _features(trees)
        known = features, _codes(block, features, first)
    for tree, weight in zip(trees, weights):
        guess += weight * tree.value[_leaves(block, tree, first, known)]
    return replace(block, guess=guess, round=block.round + len(trees))


def _with_guess(pair: tuple[Block, tuple[np.ndarray, int]]) -> Block:
    block, (guess, round_) = pair
    return replace(block, guess=guess, round=round_)


def _error(block: Block) -> tuple[int, float]:
    missed = np.abs(block.label - block.guess)[~block.trains]
    return len(missed), float(missed.sum())


def _sums(
    block: Block, new: list[Tree], weights: list[float], growing: list[tuple[int, Tree, list[int]]], first: np.ndarray, seed: int, share: float
) -> tuple[tuple[int, float], list[tuple[np.ndarray, ...]]]:
    """The validation error after the ``new`` trees; and for each growing one, rows and summed targets of the nodes asked for.

    These are given in all and for each range of known values that occurs.  A
    tree that asks for no nodes gets those of all its leaves, in all only.
    """
    features = _features([*new, *(tree for _, tree, _ in growing)])
    known = features, _codes(block, features, first)
    block = _next_state(block, new, weights, first, known)
    width, target = len(block.sizes), block.target
    trains = np.flatnonzero(block.trains[block.row])
    row, code = block.row[trains].astype(np.intp), np.repeat(np.arange(width), block.sizes)[trains]
    missing = target[row]
    found = []
    for round_, tree, nodes in growing:
        used, leaf = block.used(seed, share, round_), _leaves(block, tree, first, known)
        count = len(nodes) or len(tree.left)
        rank = np.arange(count)
        if nodes:
            rank = np.full(len(tree.left), count)
            rank[nodes] = np.arange(count)
        place = np.where(used, rank[leaf], count)
        every = np.stack([np.bincount(place, w, minlength=count + 1)[:count] for w in (None, target)])
        if not nodes:
            found.append((every,))
            continue
        cell = (place * width).take(row) + code
        rows = np.bincount(cell, minlength=count * width)[: count * width]
        cells = np.flatnonzero(rows)
        total = np.bincount(cell, missing, minlength=count * width)[cells]
        found.append((every, cells.astype(np.int32), rows[cells].astype(np.int32), total))
    return _error(block), found


def _added_up(found: list[tuple[np.ndarray, ...]], bins: Bins) -> tuple[np.ndarray, np.ndarray | None]:
    """One tree's sums over all blocks: by node, and by node and range with the value 0 included."""
    every = sum(f[0] for f in found)
    if len(found[0]) == 1:
        return every, None
    nodes, width = every.shape[1], len(bins.feature)
    sums = np.zeros((2, nodes * width))
    for _, cells, rows, total in found:
        sums[0, cells] += rows
        sums[1, cells] += total
    sums = sums.reshape(2, nodes, width)
    sums[:, :, bins.zero] += every[:, :, None] - np.add.reduceat(sums, bins.first, axis=2)
    return every, sums


def _best_splits(every: np.ndarray, sums: np.ndarray, bins: Bins, least: int, chosen: np.ndarray) -> list[tuple[float, int, np.ndarray]]:
    """Of each node's best split, its gain and last left range, and the rows and summed targets of both sides."""
    below = np.cumsum(sums, axis=2)
    left = below - (below[:, :, bins.first] - sums[:, :, bins.first])[:, :, bins.feature]
    node, cut = np.nonzero((left[0] >= least) & (every[0][:, None] - left[0] >= least) & chosen[:, bins.feature])
    low, whole = left[:, node, cut], every[:, node]
    high = whole - low
    gains = low[1] ** 2 / low[0] + high[1] ** 2 / high[0] - whole[1] ** 2 / whole[0]
    ends, best = np.searchsorted(node, np.arange(len(chosen) + 1)), []
    for start, stop in zip(ends, ends[1:]):
        if start == stop:
            best.append((0.0, -1, np.zeros((2, 2))))
            continue
        k = start + int(np.argmax(gains[start:stop]))
        best.append((float(gains[k]), int(cut[k]), np.stack([low[:, k], high[:, k]])))
    return best


def _grow(growing: Growing, every: np.ndarray, sums: np.ndarray, bins: Bins, settings, seed: int) -> None:
    """Split the open nodes of a tree; children that may be split further are open then."""
    rng = np.random.default_rng([seed, growing.round, growing.depth])
    features, least = len(bins.first), max(1, settings.min_rows_per_leaf)
    chosen = np.zeros((len(growing.open), features), bool)
    for own in chosen:
        own[rng.permutation(features)[: ceil(settings.feature_sampling * features)]] = True
    nodes, opened = growing.nodes, []
    growing.depth += 1
    for node, (gain, cut, sides) in zip(growing.open, _best_splits(every, sums, bins, least, chosen)):
        if cut < 0 or gain <= 1e-9 * sides[:, 0].sum():
            continue
        feature = int(bins.feature[cut])
        nodes[node][:4], nodes[node][5] = [len(nodes), feature, cut, bool(bins.zero[feature] <= cut)], gain
        for rows, total in sides:
            # children with fewer than twice the least rows stay leaves
            if rows >= 2 * least and growing.depth < settings.max_depth:
                opened.append(len(nodes))
            nodes.append([-1, -1, -1, False, total / rows, 0.0])
    growing.open = opened


def _mllib_model(spark: SparkSession, trees: list[Tree], weights: list[float], bins: Bins) -> GBTRegressionModel:
    """The trees as MLlib holds them."""
    context = spark.sparkContext
    jvm, array, features = context._jvm, context._gateway.new_array, len(bins.first)
    ml, regression = jvm.org.apache.spark.ml.tree, jvm.org.apache.spark.ml.regression
    leaf, inner, split = ml.LeafNode, ml.InternalNode, ml.ContinuousSplit  # looked up once, not for every node
    stats = array(jvm.double, 3)
    stats[0] = 1.0  # a node's gain is that of all its rows, so importances need no further weight
    one = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(stats, 1)
    models, shares = array(regression.DecisionTreeRegressionModel, len(trees)), array(jvm.double, len(trees))
    for k, tree in enumerate(trees):
        nodes = {}
        for n in reversed(range(len(tree.left))):
            value, left, feature = float(tree.value[n]), int(tree.left[n]), int(tree.feature[n])
            if left < 0:
                nodes[n] = leaf(value, 0.0, one)
            else:
                limit = float(bins.limits[feature][tree.cut[n] - bins.first[feature]])
                nodes[n] = inner(value, 0.0, float(tree.gain[n]), nodes.pop(left), nodes.pop(left + 1), split(feature, limit), one)
        models[k], shares[k] = regression.DecisionTreeRegressionModel(f"dtr_{uuid4().hex[:12]}", nodes[0], features), weights[k]
    return GBTRegressionModel(regression.GBTRegressionModel(f"gbtr_{uuid4().hex[:12]}", models, shares, features))


def fit_boosted_trees(
    rows: DataFrame, features: int, settings, seed: int, keep: Callable[[list[float]], int]
) -> tuple[GBTRegressionModel, list[float]]:
    """Fit until ``settings.patience`` rounds bring no lower validation error, and keep the trees up to the best round.

    ``rows`` holds ``label``, ``trains`` (false for validation rows) and the
    features other than 0 as the arrays ``feature`` and ``value``.  ``keep``
    names the best round of a curve.  Returns the model and the mean absolute
    validation error after each round; without validation rows all rounds are
    fitted and kept, and the curve is empty.
    """
    checkpoint_root(rows.sparkSession)
    bins = value_ranges(rows, features, settings.max_bins)
    table = rows.select("label", "trains", "feature", "value").mapInArrow(partial(_to_block, bins=bins), "block binary")
    start = table.rdd.mapPartitionsWithIndex(_first_state).persist(StorageLevel.MEMORY_AND_DISK)
    state, old, trees, weights, curve = start, None, [], [], []
    growing, started, done = [], 0, 0  # ``done`` trees are part of the state's predictions
    try:
        while True:
            # the others start after the first tree, which is fitted to the labels themselves
            if started < settings.max_rounds and len(growing) <= settings.max_depth and (trees or not started):
                growing.append(Growing(started, [[-1, -1, -1, False, 0.0, 0.0]], [0]))
                started += 1
            asked = [g for g in growing if g.open or g is growing[0]]
            wanted = [(g.round, g.tree, g.open) for g in asked]
            look = partial(
                _sums, new=trees[done:], weights=weights[done:], growing=wanted, first=bins.first, seed=seed, share=settings.row_sampling
            )
            found = state.map(look).collect()
            if old is not None and old is not start:
                old.unpersist()
            old = None
            count, missed = map(sum, zip(*(error for error, _ in found))) if found else (0, 0.0)
            if count and len(trees) > len(curve):
                curve.append(missed / count)
            if len(trees) == settings.max_rounds or curve and len(curve) - keep(curve) >= settings.patience:
                break
            for k, g in enumerate(asked):
                every, sums = _added_up([sums[k] for _, sums in found], bins) if found else (np.zeros((2, 1)), None)
                if not every[0].any():
                    raise ValueError("there are no rows with a known delay to train on")
                if g.open:
                    _grow(g, every, sums, bins, settings, seed)
                    continue
                growing.remove(g)
                tree = g.tree
                trees.append(replace(tree, value=np.where(tree.left < 0, every[1] / np.maximum(every[0], 1), tree.value)))
                weights.append(settings.learning_rate if weights else 1.0)
            if len(trees) == done or len(trees) % ROUNDS_PER_STATE and len(trees) % ROUNDS_PER_CHECKPOINT:
                continue
            old, step = state, partial(_next_state, trees=trees[done:], weights=weights[done:], first=bins.first)
            state, done = old.map(step), len(trees)
            if done % ROUNDS_PER_CHECKPOINT == 0:
                guesses = state.map(lambda b: (b.guess, b.round))
                guesses.checkpoint()
                guesses.count()
                state = start.zip(guesses).map(_with_guess)
            state.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        for kept in {start, state, old} - {None}:
            kept.unpersist()
    best = keep(curve) if curve else len(trees)
    return _mllib_model(rows.sparkSession, trees[:best], weights[:best], bins), curve
