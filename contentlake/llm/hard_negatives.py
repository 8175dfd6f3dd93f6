"""Hard negatives for anchors: rows of other labels that score nearly as high as the anchor's own kind.

A range partitioning by label and first component deals the vectors into
slabs, and each slab is packed into R-trees: sorted by one key after the other
and cut evenly (sort-tile-recursive), so that neighbours share a leaf. Every
node knows the least and greatest value of each component below it, which
bounds all inner products with an anchor from both sides.

An anchor searches a tree best first: the node with the highest bound comes
next, and nodes drop out whose bounds lie outside of all score windows asked
for, or strictly below the worst score still listed. What is listed is
carried from tree to tree. Anchors come in blocks of a fixed size; each block
meets all trees, which stay where they are.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentlake.llm.common import stored

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Points of a tree and of a leaf, and children of a node.
TREE_POINTS, LEAF, CHILDREN = 4096, 128, 8
#: Sort keys that a tree is cut by: the label and the components that vary most.
CUTS = 4
#: Anchors of a block.
BLOCK = 10_000


@dataclass
class Tree:
    """Points in the order of their leaves; ``levels`` holds per level, root first, the boxes of its nodes."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def tiles(keys: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """``rows`` sorted and cut by the first key, each slab by the next key, down to leaves."""
    leaves = -(-len(rows) // LEAF)
    if leaves <= 1 or not keys:
        return rows
    slabs = int(np.ceil(leaves ** (1 / len(keys))))
    rows = rows[np.argsort(keys[0][rows], kind="stable")]
    step = LEAF * -(-leaves // slabs)
    return np.concatenate([tiles(keys[1:], rows[at:at + step]) for at in range(0, len(rows), step)])


def build_tree(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> Tree:
    widest = np.argsort(-points.std(axis=0), kind="stable")[:CUTS - 1]
    order = tiles([labels, *(points[:, c] for c in widest)], np.arange(len(ids)))
    ids, labels, points = ids[order], labels[order], points[order]
    starts = np.arange(0, len(ids), LEAF)
    level = (np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts),
             np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts))
    levels = [level]
    while len(level[0]) > CHILDREN:
        starts = np.arange(0, len(level[0]), CHILDREN)
        level = tuple(f.reduceat(x, starts) for f, x in zip((np.minimum, np.maximum) * 2, level))
        levels.insert(0, level)
    return Tree(ids, labels, points, levels)


class Anchor:
    """One anchor's lists: for each score window the best rows so far, highest score first, ties by id."""

    def __init__(self, vec_id: int, label: int, point: np.ndarray, windows: list[tuple[float, float]], same: bool, k: int):
        self.vec_id, self.label, self.same, self.k = vec_id, label, same, k
        self.point, self.up, self.down = point, np.maximum(point, 0), np.minimum(point, 0)
        self.low, self.high = (np.array(x, float) for x in zip(*windows))
        self.worst = self.low.copy()  # rows below this can't get into the list any more
        self.found = [(np.empty(0), np.empty(0, np.int64)) for _ in windows]

    def search(self, tree: Tree) -> None:
        queue: list[tuple[float, int, int]] = []

        def expand(level: int, first: int, last: int) -> None:
            low, high, label_low, label_high = (x[first:last] for x in tree.levels[level])
            best, least = high @ self.up + low @ self.down, low @ self.up + high @ self.down
            if self.same:
                fits = (label_low <= self.label) & (self.label <= label_high)
            else:
                fits = (label_low != self.label) | (label_high != self.label)
            fits &= ((best[:, None] >= self.worst) & (least[:, None] <= self.high)).any(axis=1)
            for i in np.flatnonzero(fits).tolist():
                heapq.heappush(queue, (-float(best[i]), level, first + i))

        expand(0, 0, CHILDREN)
        while queue and -queue[0][0] >= self.worst.min():
            _, level, node = heapq.heappop(queue)
            if level + 1 < len(tree.levels):
                expand(level + 1, node * CHILDREN, (node + 1) * CHILDREN)
            else:
                self.read(tree, slice(node * LEAF, (node + 1) * LEAF))

    def read(self, tree: Tree, leaf: slice) -> None:
        scores, ids = tree.points[leaf] @ self.point, tree.ids[leaf]
        fits = ((tree.labels[leaf] == self.label) == self.same) & (ids != self.vec_id) & (scores >= self.worst.min())
        scores, ids = scores[fits], ids[fits]
        for w, (low, high) in enumerate(zip(self.worst, self.high)):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                s, i = np.concatenate([self.found[w][0], scores[inside]]), np.concatenate([self.found[w][1], ids[inside]])
                best = np.lexsort((i, -s))[:self.k]
                self.found[w] = s[best], i[best]
                if len(best) == self.k:
                    self.worst[w] = max(self.worst[w], s[best[-1]])


def build_trees(vectors: DataFrame) -> DataFrame:
    """One row for each tree: ``dims`` (the vectors' length) and ``tree``."""
    parts = max(1, -(-vectors.count() // TREE_POINTS))
    keys = ["dims", "label", F.get("point", F.lit(0)), "vec_id"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def tree() -> pa.RecordBatch:
            ids, labels, points, dims = zip(*held)
            # Products of up to 2 ** 53 are exact as floating-point numbers, which multiply faster.
            x = np.array(points, np.int64)
            exact = np.abs(x).max(initial=0) ** 2 * x.shape[1] < 2 ** 53
            packed = build_tree(np.array(ids, np.int64), np.array(labels, np.int64), x.astype(float) if exact else x)
            return pa.RecordBatch.from_pylist([{"dims": dims[0], "tree": pickle.dumps(packed)}], pa.schema([("dims", pa.int32()), ("tree", pa.binary())]))

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (len(held) == TREE_POINTS or held[-1][3] != row[3]):
                    yield tree()
                    held.clear()
                held.append(row)
        if held:
            yield tree()

    slabs = vectors.select("vec_id", "label", "point", "dims").repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    return stored(slabs.mapInArrow(build, "dims int, tree binary"), "trees")


def best_rows(trees: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The best ``k`` rows of each anchor's windows: ``anchor_id``, ``window`` (its place), ``vec_id``, ``score``.

    ``anchors`` has ``vec_id``, ``label``, ``point``, ``dims`` and ``windows``, an
    array of ``low`` and ``high`` scores. Only rows of the anchor's label
    count if ``same``, else only those of others.
    """
    anchors = stored(anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-anchors.count() // BLOCK))))), "anchors")
    schema = "anchor_id long, window int, vec_id long, score long"
    found = None
    for block in sorted(r["block"] for r in anchors.select("block").distinct().collect()):
        asked = anchors.filter(F.col("block") == block).collect()  # about BLOCK rows

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = [(r["dims"], Anchor(r["vec_id"], r["label"], np.array(r["point"]), [(w["low"], w["high"]) for w in r["windows"]], same, k)) for r in asked]
            for batch in batches:
                for dims, packed in zip(batch["dims"].to_pylist(), batch["tree"]):
                    tree = pickle.loads(packed.as_py())
                    for size, anchor in own:
                        if size == dims:
                            anchor.search(tree)
            rows = [(a.vec_id, w, i, int(s)) for _, a in own for w, (scores, ids) in enumerate(a.found) for s, i in zip(scores.tolist(), ids.tolist())]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                                             names=["anchor_id", "window", "vec_id", "score"])

        part = stored(trees.mapInArrow(search, schema), "best-rows")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return anchors.sparkSession.createDataFrame([], schema + ", rank int")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``point`` and ``dims`` of the rows that take part."""
    x = F.transform(F.col("embedding").cast("array<double>"), lambda v: F.floor(v * SCALE))
    # Then no inner product passes 64 bits.
    bound = 2.0 ** 31 / SCALE / F.sqrt(F.greatest(F.size("embedding"), F.lit(1)))
    fits = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < bound), F.lit(False)))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fits, F.lit(False)) & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), x.alias("point")).alias("row")))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*", F.size("row.point").alias("dims"))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the negatives nearly as close to the anchor.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is the
    condition on ``vec_id`` and ``label`` that makes a row one. A row's score is its
    inner product with the anchor, after scaling by ``SCALE`` and rounding
    down. Positives are the ``positives`` best other rows of the anchor's
    label, negatives the ``negatives`` best rows of other labels that score
    from ``least`` percent of the positive's score up to all of it; ties go to
    the smaller ``vec_id``. Positives without negatives give no rows.

    Rows take no part if their id, label, vector or a component is null, if a
    component isn't finite or so large that scores could pass 64 bits, or if
    the vector is empty. Of rows that share an id the least counts. Vectors of
    different lengths don't meet.
    """
    rows = stored(scaled_vectors(vectors), "scaled-vectors")
    trees = build_trees(rows)
    asked = rows.filter(anchors)
    all_scores = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    own = stored(best_rows(trees, asked.withColumn("windows", all_scores), True, positives), "positives")
    # Whole numbers from the least percentage up; each window takes the place of its positive's rank.
    low = F.ceil(F.col("score") * least / 100).cast("double")
    windows = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(
        F.struct("rank", low.alias("low"), F.col("score").cast("double").alias("high")))).alias("windows"))
    near = best_rows(trees, asked.join(windows, "vec_id"), False, negatives)
    own = own.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(own, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
