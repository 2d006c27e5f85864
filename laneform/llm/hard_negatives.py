"""Hard negatives for training embeddings: rows of other labels that score close below a positive.

Rows are kept in a tree. Each node has a few split points, and a row goes to the
subtree of the nearest one. For every split point the node also knows how near and how
far the rows of each sibling subtree lie from it. A search wants scores in a window. As
scores are inner products, the window is a ring around the anchor, and a subtree is left
out as soon as one split point shows that its ring and the subtree's distances cannot
meet. In the leaves that remain every score is computed exactly, so results are exact.

Split points come from a sample of ``sample`` rows, which bounds the tree however large
the table is; every row is in a leaf. Anchors are sent to the tasks ``batch`` at a time.

Defined results: rows with a null id or label, a null vector or a component that is null or
not finite take no part; nor do vectors so long that their scores would exceed 2**53.
Shorter vectors are filled with zeros. Equal rows count once. If an anchor's id has several
rows, the first by label and vector is the anchor. Other columns play no part.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneform.tables import Scratch

FAR = 1 << 60
ROWS = "id long, label int, vector binary"


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(id, label, vector) of the rows that take part; components become floor(scale * x), four bytes each."""
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("int").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"))
    length = rows.agg(F.max(F.size("vector"))).first()[0] or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(int)
            starts = np.cumsum(sizes) - sizes
            full = np.zeros((len(lists), max(1, length)))
            full[np.repeat(np.arange(len(lists)), sizes), np.arange(sizes.sum()) - np.repeat(starts, sizes)] = (
                lists.flatten().to_numpy(zero_copy_only=False))
            with np.errstate(all="ignore"):
                full = np.floor(scale * full)
                good = np.einsum("ij,ij->i", full, full) < 1 << 53  # False for NaN
            raw = [v.tobytes() for v in full[good].astype(np.int32)]
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([kept.column("id"), kept.column("label"), pa.array(raw, pa.binary())], ["id", "label", "vector"])

    return rows.mapInArrow(run, ROWS).distinct()


def matrix(vectors: list[bytes]) -> np.ndarray:
    """One row of numbers for each vector."""
    return np.frombuffer(b"".join(vectors), np.int32).reshape(len(vectors), -1).astype(np.float64)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T))


@dataclass
class Node:
    """Split points, the subtree of each (a node, or a leaf as ``-1 - leaf``) and what is known of their distances."""

    points: np.ndarray
    subtrees: list[int] = field(default_factory=list)
    near: np.ndarray | None = None
    far: np.ndarray | None = None


class Tree:
    """Nodes with split points from a sample; node 0 is the root."""

    def __init__(self, sample: np.ndarray, ways: int = 8, leaf: int = 64):
        self.nodes: list[Node] = []
        self.leaves = 0
        self._ways, self._leaf = ways, leaf
        self._grow(sample, top=True)

    def _grow(self, rows: np.ndarray, top: bool = False) -> int:
        points = rows[:1]
        if top or len(rows) > self._leaf:
            gap = distances(rows, points)[:, 0]
            while len(points) < self._ways and len(rows) and gap.max() > 0:
                points = np.vstack([points, rows[gap.argmax()]])  # the row farthest from all points so far
                gap = np.minimum(gap, distances(rows, points[-1:])[:, 0])
        if not top and len(points) < 2:
            self.leaves += 1
            return -self.leaves
        number = len(self.nodes)
        self.nodes.append(node := Node(points, near=np.full((len(points),) * 2, np.inf), far=np.full((len(points),) * 2, -np.inf)))
        own = distances(rows, points).argmin(1) if len(rows) else np.zeros(0)
        for j in range(len(points)):
            node.subtrees.append(self._grow(rows[own == j]) if len(points) > 1 else self._grow(rows[:0]))
        return number

    def place(self, rows: np.ndarray, widen: bool = False) -> np.ndarray:
        """The leaf of each row. With ``widen``, distances seen on the way are added to what the nodes know."""
        leaves = np.zeros(len(rows), np.int32)
        todo = [(0, np.arange(len(rows)))]
        while todo:
            number, at = todo.pop()
            if number < 0:
                leaves[at] = -1 - number
                continue
            node = self.nodes[number]
            gaps = distances(rows[at], node.points)
            own = gaps.argmin(1)
            for j, subtree in enumerate(node.subtrees):
                if (own == j).any():
                    if widen:
                        node.near[:, j] = np.minimum(node.near[:, j], gaps[own == j].min(0))
                        node.far[:, j] = np.maximum(node.far[:, j], gaps[own == j].max(0))
                    todo.append((subtree, at[own == j]))
        return leaves

    def reach(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, shortest: float, longest: float) -> dict[int, np.ndarray]:
        """For each leaf, the anchors whose window of scores ``low`` to ``high`` it may hold.

        ``shortest`` and ``longest`` bound the squared lengths of all rows.
        """
        length = (anchors * anchors).sum(1)
        slack = 1e-6 * (1 + np.sqrt(length + longest))
        outer = np.sqrt(np.maximum(0, length + longest - 2 * low)) + slack
        inner = np.sqrt(np.maximum(0, length + shortest - 2 * high)) - slack
        found, todo = {}, [(0, np.arange(len(anchors)))]
        while todo:
            number, at = todo.pop()
            if number < 0:
                found[-1 - number] = at
                continue
            node = self.nodes[number]
            gaps = distances(anchors[at], node.points)
            for j, subtree in enumerate(node.subtrees):
                # A row x of this subtree lies between |gap - d| and gap + d from the anchor, d being its distance from a split point.
                left = np.ones(len(at), bool)
                for gap, near, far in zip(gaps.T, node.near[:, j], node.far[:, j], strict=True):
                    left &= (np.maximum(near - gap, gap - far) <= outer[at]) & (gap + far >= inner[at])
                if left.any():
                    todo.append((subtree, at[left]))
        return found


def measured(vectors: DataFrame, tree: Tree) -> tuple[float, float]:
    """Let the nodes know the distances of all rows; return the least and greatest squared length.

    Tasks send one row for each pair of split points, and Spark joins them, so what
    reaches the driver is as large as the tree.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(shared.value)
        least, most = np.inf, -np.inf
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch.column("vector").to_pylist())
                own.place(rows, widen=True)
                length = (rows * rows).sum(1)
                least, most = min(least, length.min()), max(most, length.max())
        out = [(k, i, j, float(n.near[i, j]), float(n.far[i, j])) for k, n in enumerate(own.nodes) for i, j in np.ndindex(n.near.shape)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, (-1, 0, 0, float(least), float(most)), strict=True)],
                                         ["node", "i", "j", "near", "far"])

    found = vectors.mapInArrow(run, "node long, i long, j long, near double, far double").groupBy("node", "i", "j").agg(
        F.min("near"), F.max("far")).collect()
    bounds = (0.0, 0.0)
    for k, i, j, near, far in found:
        if k < 0:
            bounds = (near, far)
        else:
            tree.nodes[k].near[i, j], tree.nodes[k].far[i, j] = near, far
    return bounds


def best(key: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first ``k`` of each key, higher scores first, ties by smaller id."""
    order = np.lexsort((ids, -score, key))
    key = key[order]
    return order[np.arange(len(key)) - np.searchsorted(key, key) < k]


class Search:
    """The best ``k`` rows for every window of a batch of anchors, among the rows shown so far."""

    def __init__(self, anchors: list, k: int, same: bool, kind: type):
        self.ids = np.array([a.id for a in anchors])
        self.labels = np.array([a.label for a in anchors])
        self.full = matrix([a.vector for a in anchors])
        self.vectors = self.full.astype(kind)
        width = max(len(a.low) for a in anchors)
        self.low, self.high = (np.array([[*w, *[fill] * (width - len(w))] for w in ws], np.int64)
                               for ws, fill in (([a.low for a in anchors], FAR), ([a.high for a in anchors], -FAR)))
        self.k, self.same = k, same
        self.found = [np.zeros(0, np.int64)] * 3  # window (anchor * width + number), score, id

    def look(self, at: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Compare rows with the anchors ``at`` and keep what is among the best."""
        step = max(1, (1 << 22) // max(1, len(at)))
        for s in range(0, len(ids), step):
            score = self.vectors[at] @ vectors[s:s + step].T
            fits = ((self.labels[at][:, None] == labels[s:s + step]) == self.same) & (self.ids[at][:, None] != ids[s:s + step])
            new = [self.found]
            for w in range(self.low.shape[1]):
                a, b = np.nonzero(fits & (score >= self.low[at, w][:, None]) & (score <= self.high[at, w][:, None]))
                new.append([at[a] * self.low.shape[1] + w, score[a, b].astype(np.int64), ids[s:s + step][b]])
            key, score, found = (np.concatenate(x) for x in zip(*new, strict=True))
            top = best(key, score, found, self.k)
            self.found = [key[top], score[top], found[top]]
            # A full window needs nothing below its last score any more.
            windows, first, n = np.unique(self.found[0], return_index=True, return_counts=True)
            full = n == self.k
            self.low.reshape(-1)[windows[full]] = self.found[1][(first + n - 1)[full]]


def search(index: DataFrame, anchors: DataFrame, tree: Tree, bounds: tuple[float, float], k: int, same: bool, sample: list,
           scratch: Scratch, name: str, batch: int) -> DataFrame:
    """(anchor_id, window, rank, id, score): the best ``k`` rows of ``index`` for every window of every anchor.

    ``anchors`` has (id, label, vector, low, high), the last two being arrays. Only rows of the same label
    count, or with ``same`` false only those of others. Windows first close in on what ``sample`` holds.
    """
    spark = index.sparkSession
    kind = np.float32 if bounds[1] < 1 << 24 else np.float64  # single precision is exact for smaller scores
    path = scratch.path(name)
    found = "anchor_id long, window int, score long, id long"
    spark.createDataFrame([], found).write.parquet(path)
    for some in batched(anchors.toLocalIterator(), batch):
        first = Search(list(some), k, same, kind)
        first.look(np.arange(len(some)), *sample[:2], sample[2].astype(kind))
        first.found = [x[:0] for x in first.found]
        shared = spark.sparkContext.broadcast((first, tree))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, tree = copy.copy(shared.value[0]), shared.value[1]
            own.low = own.low.copy()
            reach = tree.reach(own.full, own.low.min(1), own.high.max(1), *bounds)
            for rows in batches:
                leaves, ids, labels = (rows.column(c).to_numpy() for c in ("leaf", "id", "label"))
                vectors = matrix(rows.column("vector").to_pylist()).astype(kind) if len(ids) else None
                for leaf in np.unique(leaves):
                    if leaf in reach:
                        own.look(reach[leaf], ids[leaves == leaf], labels[leaves == leaf], vectors[leaves == leaf])
            key, score, ids = own.found
            width = own.low.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(own.ids[key // width]), pa.array((key % width).astype(np.int32)), pa.array(score), pa.array(ids)],
                                             ["anchor_id", "window", "score", "id"])

        index.mapInArrow(run, found).write.mode("append").parquet(path)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return spark.read.schema(found).parquet(path).withColumn("rank", rank).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         sample: int = 4096, batch: int = 8192) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for (vec_id, embedding, label) rows.

    ``anchors`` selects rows by ``id``. An anchor's positives are its best rows of the same label; the
    negatives of a positive are the best rows of other labels with ``low`` to ``high`` percent of its score.
    """
    scratch = Scratch(rows.sparkSession, "negatives")
    vectors = scratch.stage(whole_vectors(rows), "vectors")
    some = vectors.orderBy(F.xxhash64("id", "label", "vector")).limit(sample).collect()
    if not some:
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    seen = [np.array([r.id for r in some]), np.array([r.label for r in some]), matrix([r.vector for r in some])]
    tree = Tree(seen[2])
    bounds = measured(vectors, tree)
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield b.append_column("leaf", pa.array(shared.value.place(matrix(b.column("vector").to_pylist()))))

    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), vectors.count() // 100_000)
    index = scratch.stage(vectors.mapInArrow(place, ROWS + ", leaf int").repartitionByRange(parts, "leaf", "id")
                          .sortWithinPartitions("leaf", "id"), "index")
    scratch.remove("vectors")
    asked = index.where(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    ends = [F.array(F.lit(x).cast("long")).alias(n) for n, x in (("low", -FAR), ("high", FAR))]
    near = scratch.stage(search(index, asked.select("*", *ends), tree, bounds, positives, True, seen, scratch, "same", batch).select(
        "anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    window = F.struct("place", F.ceil(F.col("positive_score") * low / 100).alias("low"), F.floor(F.col("positive_score") * high / 100).alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(window)).alias("w"))
    asked = asked.join(windows, "id").select("id", "label", "vector", "w.low", "w.high")
    found = search(index, asked, tree, bounds, negatives, False, seen, scratch, "other", batch)
    return near.join(found.withColumn("place", F.col("window") + 1), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
