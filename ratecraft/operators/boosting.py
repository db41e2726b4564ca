"""Gradient-boosted regression trees for any loss with a slope and a curvature.

Feature values are put into at most ``BINS`` bins once, between cut points from
a bounded sample of rows. After that, each level of a tree is one pass over
small whole numbers: every block of rows sums up slope, curvature and count by
node, feature and bin, Spark adds up the blocks, and the best cut of each node
follows from these sums, whose size doesn't depend on the number of rows.

A leaf takes the Newton step: minus its slope over its curvature.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 32
SAMPLE_ROWS = 10_000
SEED = 42
# So many trees are added up anew in each pass before the scores are stored with the rows.
PENDING_TREES = 4
# With more parts than this, sums are added up in two steps, so that one place never receives them all.
DIRECT_PARTS = 32

Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # bins (feature, row), target, weight, score
Loss = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass
class Tree:
    """A full binary tree, nodes by level. Rows above a node's cut go right; a node without a cut sends all left."""

    depth: int
    feature: np.ndarray
    bin: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def of_bins(self, bins: np.ndarray) -> np.ndarray:
        return self.value[place(bins, self.feature, self.bin, self.depth)]

    def of_values(self, x: np.ndarray) -> np.ndarray:
        return self.value[place(x, self.feature, self.threshold, self.depth)]


def place(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """The node, counted from 0 within its level, that each row (a column of ``x``) reaches after ``depth`` cuts."""
    node, at, flat = np.zeros(x.shape[1], np.int64), np.arange(x.shape[1]), np.ravel(x)
    start = np.asarray(feature) * x.shape[1]
    for _ in range(depth):
        node = 2 * node + 1 + (flat.take(start.take(node) + at) > cut.take(node))
    return node - (2**depth - 1)


def cut_points(values: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Up to ``BINS`` - 1 values between neighbours, with about equal weight between them."""
    distinct, at = np.unique(values, return_inverse=True)
    if len(distinct) > BINS:
        so_far = np.cumsum(np.bincount(at, weight))
        wanted = so_far[-1] * np.arange(1, BINS) / BINS
        after = np.clip(np.searchsorted(so_far, wanted), 1, len(distinct) - 1)
        before = after - (wanted - so_far[after - 1] < so_far[after] - wanted)
        last = np.unique(np.minimum(before, len(distinct) - 2))
    else:
        last = np.arange(len(distinct) - 1)
    return (distinct[last] + distinct[last + 1]) / 2


def _matrix(column: pa.Array) -> np.ndarray:
    """Features by rows."""
    return np.ascontiguousarray(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).T)


def _values(data: DataFrame) -> Column:
    """The column ``features`` as an array of doubles."""
    return vector_to_array("features") if isinstance(data.schema["features"].dataType, VectorUDT) else F.col("features")


def gather(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``features``: the named columns as an array of doubles, with 0 for missing values.

    Spark compiles this to plain code, so it is much faster than a vector where rows are many.
    """
    filled = df.na.fill(0.0, subset=list(features))
    return filled.withColumn("features", F.array(*[F.col(c).cast("double") for c in features]))


def _blocks(rows: DataFrame, cuts: list[np.ndarray], start: float) -> RDD:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins = np.stack([np.searchsorted(c, x).astype(np.uint8) for c, x in zip(cuts, _matrix(batch.column(0)), strict=True)])
                y, w = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2))
                yield pa.RecordBatch.from_pydict({"block": [pickle.dumps((bins, y, w, np.full(len(y), start)))]})

    packed = rows.mapInArrow(pack, "block binary").rdd.map(lambda row: pickle.loads(row[0]))
    return packed.persist(StorageLevel.MEMORY_AND_DISK)


def _scored(block: Block, trees: Sequence[tuple[float, Tree]]) -> Block:
    bins, y, w, score = block
    return bins, y, w, sum((rate * tree.of_bins(bins) for rate, tree in trees), score)


def _sums(block: Block, loss: Loss, feature: np.ndarray, cut: np.ndarray, level: int) -> np.ndarray:
    """Slope, curvature and number of rows by node of the level, feature and bin."""
    bins, y, w, score = block
    slope, curve = loss(y, w, score)
    node = place(bins, feature, cut, level) * BINS
    out = np.empty((3, 2**level, len(bins), BINS))
    for k, mine in enumerate(bins):
        at = node + mine
        for total, part in zip(out, (slope, curve, None), strict=True):
            total[:, k] = np.bincount(at, part, 2**level * BINS).reshape(-1, BINS)
    return out


def _total(blocks: RDD, measure: Callable[[Block], np.ndarray]) -> np.ndarray:
    def of_part(part: Iterable[Block]) -> Iterator[np.ndarray]:
        total = None
        for block in part:
            total = measure(block) if total is None else total + measure(block)
        if total is not None:
            yield total

    return blocks.mapPartitions(of_part).treeReduce(add, 1 if blocks.getNumPartitions() <= DIRECT_PARTS else 2)


def _grow(blocks: RDD, pending: list[tuple[float, Tree]], loss: Loss, cuts: list[np.ndarray], depth: int, min_leaf_rows: int) -> Tree:
    inner = 2**depth - 1
    feature, cut, threshold = np.zeros(inner, np.int64), np.full(inner, BINS), np.full(inner, np.inf)
    value = np.zeros(2**depth)
    for level in range(depth):
        sums = _total(blocks, lambda block, level=level: _sums(_scored(block, pending), loss, feature, cut, level))
        whole = sums[:, :, 0].sum(-1)
        left = sums.cumsum(-1)[..., :-1]
        right = whole[..., None, None] - left
        allowed = (np.minimum(left[2], right[2]) >= max(min_leaf_rows, 1)) & (left[1] > 0) & (right[1] > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            kept = whole[0] ** 2 / whole[1]
            gain = np.where(allowed, left[0] ** 2 / left[1] + right[0] ** 2 / right[1] - kept[:, None, None], 0.0)
        for node, best in enumerate(gain.reshape(len(gain), -1).argmax(1)):
            k, at = divmod(int(best), BINS - 1)
            sides = (whole[:, node], np.zeros(3))
            if gain[node, k, at] > 0:
                here = 2**level - 1 + node
                feature[here], cut[here], threshold[here] = k, at, cuts[k][at]
                sides = (left[:, node, k, at], right[:, node, k, at])
            if level == depth - 1:
                value[2 * node : 2 * node + 2] = [-slope / curve if curve > 0 else 0.0 for slope, curve, _ in sides]
    return Tree(depth, feature, cut, threshold, value)


def boost(
    data: DataFrame, y: Column, w: Column, loss: Loss, start: float, rates: Sequence[float], depth: int, min_leaf_rows: int,
    later: DataFrame | None = None, least_gain: float = 0.0,
) -> list[tuple[float, Tree]]:
    """One tree for each of ``rates``, its share of the Newton step; ``data`` has a column ``features``, a vector or an array of doubles.

    With ``later`` rows, trees are added only while the mean squared error on these falls by a share of ``least_gain``.
    """
    columns = [_values(data).alias("x"), y.cast("double").alias("y"), w.cast("double").alias("w")]
    rows = data.select(*columns)
    n = rows.count()
    sample = (rows.sample(SAMPLE_ROWS / n, SEED) if n > SAMPLE_ROWS else rows).select("x", "w").toArrow().combine_chunks()
    weight = sample["w"].to_numpy()
    cuts = [cut_points(x, weight) for x in _matrix(sample["x"].combine_chunks())]
    blocks = _blocks(rows, cuts, start)
    held = None if later is None else _blocks(later.select(*columns), cuts, start)
    kept, trees, pending, least = [blocks], [], [], np.inf
    try:
        for rate in rates:
            trees.append((rate, _grow(blocks, pending, loss, cuts, depth, min_leaf_rows)))
            pending = [*pending, trees[-1]]
            if held is not None:
                squares, number = _total(held, lambda b: np.array([np.sum((b[1] - _scored(b, trees)[3]) ** 2), len(b[1])]))
                error = squares / number
                if least - error < least_gain * max(error, 0.01):
                    trees.pop()
                    break
                least = error
            for old in kept[:-1]:
                old.unpersist()
            kept = kept[-1:]
            if len(pending) == PENDING_TREES:
                blocks = blocks.map(lambda b, pending=pending: _scored(b, pending)).persist(StorageLevel.MEMORY_AND_DISK)
                kept, pending = [*kept, blocks], []
    finally:
        for part in [*kept, *([] if held is None else [held])]:
            part.unpersist()
    return trees


def boosted_score(rows: DataFrame, start: float, trees: Sequence[tuple[float, Tree]], name: str = "_score") -> DataFrame:
    """Add ``name`` = ``start`` + the sum of rate x tree for the column ``features``."""
    trees = list(trees)

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        x = _matrix(features) if len(features) else np.empty((0, 0))
        return pa.array(sum((rate * tree.of_values(x) for rate, tree in trees), np.full(len(features), start)))

    return rows.withColumn(name, score(_values(rows)))
