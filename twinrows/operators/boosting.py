"""Gradient-boosted trees, grown from histograms that Spark sums over all rows.

Every number is replaced by its bin, so a row takes a byte for each feature. A
level of a tree costs one pass, which serves all models that are fitted together:
each task adds up the slopes and curvatures of its rows' logistic loss by node,
feature and bin, and the best splits follow from the sums. These are sums of whole
numbers, so they do not depend on how the rows are dealt to tasks. Of a split node's
two sides only the one with fewer rows is added up; the other is what is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 17
# Slopes and curvatures are whole multiples of this; their sums stay exact up to a billion rows.
UNIT = 2.0**-22
# Added to the curvature of a leaf, and the least curvature that it must have.
SHRINKAGE, LEAST_CURVATURE = 1.0, 1.0
# After so many trees the rows are scored afresh from their bins, so that a lost part is soon made again.
FRESH_TREES = 10
QUANTILE_ERROR = 0.001
# Up to so many parts, their sums are added on the driver at once.
DIRECT_PARTS = 64


class Tree(NamedTuple):
    """A full binary tree: a row goes right at a node if its bin of ``feature`` is above ``cut``."""

    feature: np.ndarray
    cut: np.ndarray
    leaves: np.ndarray


class Block(NamedTuple):
    """Binned rows of one model (a line for each feature) with their label, weight and score so far."""

    model: int
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    score: np.ndarray


class BoostedTrees(NamedTuple):
    """``edges`` holds each feature's inner bin borders; a value on a border belongs below it."""

    edges: list[np.ndarray]
    trees: list[Tree]

    def probability(self, columns: Sequence[Column]) -> Column:
        """The probability of label 1, from the features in their training order."""
        model = self

        @F.arrow_udf("double")
        def probability(*values: pa.Array) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-_scores(_binned(values, model.edges), model.trees))))

        return probability(*columns)


def _binned(columns: Sequence[pa.Array], edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(cuts, column.to_numpy(zero_copy_only=False)).astype(np.uint8) for column, cuts in zip(columns, edges)])


def _nodes(bins: np.ndarray, tree: Tree, depth: int) -> np.ndarray:
    """Each row's place within level ``depth`` of a tree."""
    rows, place = np.arange(bins.shape[1]), np.zeros(bins.shape[1], np.intp)
    for level in range(depth):
        node = place + (1 << level) - 1
        place = 2 * place + (bins[tree.feature[node], rows] > tree.cut[node])
    return place


def _scores(bins: np.ndarray, trees: list[Tree]) -> np.ndarray:
    total = np.zeros(bins.shape[1])
    for tree in trees:
        total += tree.leaves[_nodes(bins, tree, len(tree.leaves).bit_length() - 1)]
    return total


def _blocks(edges: list[list[np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn batches of features, label, weight and number of the model into blocks of bytes, each of one model."""

    def packed(model: int, held: list[tuple]) -> pa.RecordBatch:
        parts = [np.concatenate(part, -1).tobytes() for part in zip(*held)]
        return pa.RecordBatch.from_arrays([pa.array([model], pa.int32()), *(pa.array([part], pa.binary()) for part in parts)], names=["model", "bins", "label", "weight"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}
        for batch in batches:
            numbers = batch.column(batch.num_columns - 1).to_numpy()
            for model in np.unique(numbers).tolist():
                *features, label, weight, _ = batch.filter(pa.array(numbers == model)).columns
                own = held.setdefault(model, [])
                own.append((_binned(features, edges[model]), label.to_numpy(zero_copy_only=False), weight.to_numpy(zero_copy_only=False)))
                if sum(len(part[1]) for part in own) >= BLOCK_ROWS:
                    yield packed(model, held.pop(model))
        for model, own in held.items():
            yield packed(model, own)

    return pack


def _block(row) -> Block:
    label = np.frombuffer(row["label"])
    return Block(row["model"], np.frombuffer(row["bins"], np.uint8).reshape(-1, len(label)), label, np.frombuffer(row["weight"]), np.zeros(len(label)))


def _added(a: dict[int, np.ndarray], b: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return {model: a[model] + b[model] if model in a and model in b else a.get(model, b.get(model)) for model in a | b}


def _sums(blocks: RDD, growing: list[Tree], smaller: list[np.ndarray], depth: int, n_bins: int) -> dict[int, np.ndarray]:
    """Slope and curvature of each model's loss and number of rows, by node, feature and bin; below the root, of each split node's ``smaller`` side."""
    nodes = max(1, 1 << depth >> 1)

    def add_up(part: Iterator[Block]) -> Iterator[dict[int, np.ndarray]]:
        total: dict[int, np.ndarray] = {}
        for model, bins, label, weight, score in part:
            place = _nodes(bins, growing[model], depth)
            if depth:
                rows = np.flatnonzero(smaller[model][place])
                place, bins, label, weight, score = place[rows] >> 1, bins.take(rows, 1), label[rows], weight[rows], score[rows]
            guess = 1 / (1 + np.exp(-score))
            slope, curvature = np.rint((guess - label) * weight / UNIT), np.rint(guess * (1 - guess) * weight / UNIT)
            first = place * n_bins
            size = n_bins * nodes
            found = np.empty((3, len(bins), size))
            for f, line in enumerate(bins):
                cell = first + line
                found[:, f] = np.bincount(cell, slope, size), np.bincount(cell, curvature, size), np.bincount(cell, minlength=size)
            total = _added(total, {model: found})
        yield total

    total = blocks.mapPartitions(add_up).treeReduce(_added, 1 if blocks.getNumPartitions() <= DIRECT_PARTS else 2)
    units = np.array([UNIT, UNIT, 1]).reshape(3, 1, 1, 1)
    return {model: sums.reshape(3, -1, nodes, n_bins).transpose(0, 2, 1, 3) * units for model, sums in total.items()}


def _split(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature and bin that split each node best, and the (slope, curvature, rows) of both sides; a node that gains nothing keeps its rows on the left."""
    left = sums.cumsum(-1)
    whole = left[..., -1:]
    right = whole - left
    worth = lambda side: side[0] ** 2 / (side[1] + SHRINKAGE)
    allowed = (left[1] >= LEAST_CURVATURE) & (right[1] >= LEAST_CURVATURE)
    gain = np.where(allowed, worth(left) + worth(right) - worth(whole), 0).reshape(sums.shape[1], -1)
    best, nodes = gain.argmax(1), np.arange(sums.shape[1])
    feature, cut = np.divmod(best, sums.shape[3])
    cut = np.where(gain[nodes, best] > 1e-9, cut, sums.shape[3] - 1)
    return feature, cut, np.stack([left[:, nodes, feature, cut], right[:, nodes, feature, cut]], -1)


def _grown(blocks: RDD, models: int, depth: int, n_bins: int, step: float) -> list[Tree]:
    """The next tree of every model."""
    trees = [Tree(np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(1))] * models
    above, smaller = [np.zeros(0)] * models, [np.zeros(0, bool)] * models
    for level in range(depth):
        for model, sums in _sums(blocks, trees, smaller, level, n_bins).items():
            if level:
                left = np.where(smaller[model][::2, None, None], sums, above[model] - sums)
                sums = np.stack([left, above[model] - left], 2).reshape(3, -1, *sums.shape[2:])
            feature, cut, (slope, curvature, rows) = _split(sums)
            leaves = -step * slope.ravel() / (curvature.ravel() + SHRINKAGE)
            trees[model] = Tree(np.r_[trees[model].feature, feature], np.r_[trees[model].cut, cut], leaves)
            fewer = rows[:, 0] < rows[:, 1]
            above[model], smaller[model] = sums, np.stack([fewer, ~fewer], 1).ravel()
    return trees


def bin_edges(rows: DataFrame, features: Sequence[str], n_bins: int) -> list[np.ndarray]:
    """The inner borders of up to ``n_bins`` bins of each feature, with about equally many rows in each."""
    levels = [i / n_bins for i in range(1, n_bins)]
    return [np.unique(np.array(cuts, float)) for cuts in rows.approxQuantile(list(features), levels, QUANTILE_ERROR)]


def boost(rows: DataFrame, edges: list[list[np.ndarray]], trees: int, depth: int, step: float) -> list[BoostedTrees]:
    """Fit a model of ``trees`` trees with ``depth`` levels for each list of bin edges.

    Rows hold the features in the order of their edges, a 0/1 label, a weight and
    the number of the model that learns from them. A missing feature counts as a
    very large one. Rows keep the parts they come in, and every level of a tree
    waits for the largest part.
    """
    n_bins = max(len(cuts) for own in edges for cuts in own) + 1
    points = rows.mapInArrow(_blocks(edges), "model int, bins binary, label binary, weight binary").rdd.map(_block).persist(StorageLevel.MEMORY_AND_DISK)
    grown: list[list[Tree]] = [[] for _ in edges]
    before, current = None, points
    for n in range(1, trees + 1):
        for model, tree in enumerate(_grown(current, len(edges), depth, n_bins, step)):
            grown[model].append(tree)
        # The current scores are stored by now, and those before them are no longer read.
        if before not in (None, points):
            before.unpersist()
        afresh = n % FRESH_TREES == 0
        source, new = (points, [list(own) for own in grown]) if afresh else (current, [own[-1:] for own in grown])
        if n < trees:
            next_scores = source.map(_scorer(new)).persist(StorageLevel.MEMORY_AND_DISK)
            before, current = current, next_scores
    for stored in {points, current}:
        stored.unpersist()
    return [BoostedTrees(cuts, own) for cuts, own in zip(edges, grown)]


def _scorer(trees: list[list[Tree]]) -> Callable[[Block], Block]:
    """Add each model's trees to the scores of its blocks."""
    return lambda block: block._replace(score=block.score + _scores(block.bins, trees[block.model]))
