"""Hard negatives of embeddings: rows of other labels that score nearly as high as an anchor's positives.

Vectors are packed into trees of bounding boxes. A box gives an interval for the inner
product of an anchor with every vector inside, so a best-first search skips boxes that
can hold nothing wanted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chainlens.session import ship_package

#: Positives of an anchor, negatives of each positive, and the percentages of the positive's score between which they lie.
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)
#: Vectors of a tree and of its lowest boxes, and boxes that one of the next level holds.
TREE_ROWS = 8192
LEAF = 64
FANOUT = 8
#: Anchors that one pass over the vectors serves, and tasks of a pass at most; a task goes through its trees one by one.
ANCHORS = 4096
TASKS = 2048

Best = list[tuple[int, int]]


def tile(x: np.ndarray) -> np.ndarray:
    """An order of the rows in which every ``LEAF`` neighbours lie close together.

    Sort-tile-recursive: sorted by one coordinate the rows are cut into slabs, each slab is sorted by the next
    coordinate and cut again. The most widely spread coordinates come first.
    """
    spread = np.argsort(-x.std(axis=0), kind="stable")

    def cut(rows: np.ndarray, k: int) -> list[np.ndarray]:
        leaves = -(-len(rows) // LEAF)
        if leaves <= 1 or k == len(spread):
            return [rows]
        rows = rows[np.argsort(x[rows, spread[k]], kind="stable")]
        slabs = max(2, round(leaves ** (1 / (len(spread) - k))))
        step = -(-leaves // slabs) * LEAF
        return [part for a in range(0, len(rows), step) for part in cut(rows[a : a + step], k + 1)]

    return np.concatenate(cut(np.arange(len(x)), 0))


class BoxTree:
    """Tiled vectors with the bounding boxes of every ``LEAF`` of them, of every ``FANOUT`` boxes, and so on to one."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        self.ids, self.labels, self.x = ids, labels, x
        starts = np.arange(0, len(x), LEAF)
        self.levels = [(np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level the least and greatest inner product that an anchor can have inside a box, coordinate by coordinate."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.levels]

    def search(self, scores: Callable[[int], np.ndarray], bounds: list[tuple[np.ndarray, np.ndarray]], wanted: np.ndarray, k: int, best: Best, least: float, most: float) -> Best:
        """The ``k`` first of ``best`` and the wanted rows with a score from ``least`` to ``most``, as ``(-score, id)``.

        The box that may hold the highest score is opened next. Boxes outside the window or strictly
        below the last of ``k`` rows found are left closed; equal ones may hold a smaller id.
        """
        top = len(self.levels) - 1
        queue = [(-min(high, most), top, i) for i, (low, high) in enumerate(zip(bounds[top][0], bounds[top][1])) if high >= least and low <= most]
        heapify(queue)
        while queue:
            bound, level, i = heappop(queue)
            floor = -best[-1][0] if len(best) == k else least
            if -bound < floor:
                break
            if level:
                low, high = (b[i * FANOUT : (i + 1) * FANOUT] for b in bounds[level - 1])
                for j in np.flatnonzero((high >= floor) & (low <= most)).tolist():
                    heappush(queue, (-min(high[j], most), level - 1, i * FANOUT + j))
                continue
            found, rows = scores(i), slice(i * LEAF, (i + 1) * LEAF)
            good = np.flatnonzero((found >= floor) & (found <= most) & wanted[rows])
            if len(good):
                best = sorted(best + [(-int(s), n) for s, n in zip(found[good].tolist(), self.ids[rows][good].tolist())])[:k]
        return best


def _trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each tree of a task, which follow each other."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        for tree, part in batch.groupby("tree", sort=False):
            if waiting and waiting[0]["tree"].iloc[0] != tree:
                yield pd.concat(waiting)
                waiting = []
            waiting.append(part)
    if waiting:
        yield pd.concat(waiting)


def _look(batches: Iterator[pd.DataFrame], anchors: pd.DataFrame, k: int, same_label: bool) -> Iterator[pd.DataFrame]:
    """The ``k`` best rows of a task for each of the ``anchors(id, label, x, asked)`` and each ``(positive, least, most)`` asked."""
    best: dict[tuple[int, int], Best] = {}
    groups = {width: (rows, np.stack(rows["x"].to_numpy())) for width, rows in anchors.groupby(anchors["x"].map(len))}
    for packed in _trees(batches):
        x = np.stack(packed["x"].to_numpy())
        if x.shape[1] not in groups:
            continue
        rows, vectors = groups[x.shape[1]]
        # Products of whole numbers are exact as doubles below 2**53, beyond as longs.
        kind = np.float64 if float(np.abs(vectors).max()) * float(np.abs(x).max()) * x.shape[1] < 2**53 else np.int64
        tree, own = BoxTree(packed["id"].to_numpy(), packed["label"].to_numpy(), x.astype(kind)), vectors.astype(kind)
        bounds = tree.bounds(own)
        for n, (anchor, label, asked) in enumerate(zip(rows["id"].tolist(), rows["label"].tolist(), rows["asked"])):
            wanted = (tree.labels == label) & (tree.ids != anchor) if same_label else tree.labels != label
            scores = cache(lambda i, a=own[n], tree=tree: tree.x[i * LEAF : (i + 1) * LEAF] @ a)
            near = [(low[n], high[n]) for low, high in bounds]
            for positive, least, most in asked:
                best[anchor, positive] = tree.search(scores, near, wanted, k, best.get((anchor, positive), []), least, most)
    out = [(anchor, positive, row, -score) for (anchor, positive), found in best.items() for score, row in found]
    if out:
        yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "found", "score"])


def hard_negatives(
    vectors: DataFrame, anchor: Column, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW, scale: int = 256,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for every row that ``anchor`` marks.

    Components are multiplied by ``scale`` and rounded down, so scores are whole numbers and must fit a
    long. Higher scores come first, ties by smaller id. The positives of an anchor are its first ``positives``
    other rows of the same label. For each, the first ``negatives`` rows of other labels come out whose score
    lies between the two percentages of the positive's.

    Rows with a null id or label and null, empty or non-finite vectors take no part; of rows that share an id, the one
    with the smallest label and vector counts. Vectors of different lengths are never compared. An empty
    table gives an empty one. Anchors are served in blocks, each by two passes over all trees; only a block and its
    positives reach the driver, and only the best rows of each task are shuffled.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    value = F.col(embedding).cast("array<double>")
    usable = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(value) > 0)
    whole = F.transform(value, lambda v: F.floor(v * scale).cast("long"))
    rows = vectors.where(usable & F.col(label).isNotNull() & F.col(vec_id).isNotNull())
    rows = rows.select(F.col(vec_id).cast("long").alias("id"), anchor.alias("anchor"), F.struct(F.col(label).cast("long").alias("label"), whole.alias("x")).alias("v"))
    rows = rows.groupBy("id").agg(F.min("v").alias("v"), F.max("anchor").alias("anchor")).select("id", "anchor", "v.*").checkpoint()
    parts = 1 + rows.count() // TREE_ROWS

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [b for b in batches if len(b)]
        if found:
            together = pd.concat(found, ignore_index=True)
            for _, part in together.groupby(together["x"].map(len)):
                yield part.iloc[tile(np.stack(part["x"].to_numpy()))].assign(tree=part["id"].min())[["tree", "id", "label", "x"]]

    dealt = rows.select("id", "label", "x").repartitionByRange(parts, F.size("x"), F.get("x", F.lit(0)), "id")
    trees = dealt.mapInPandas(pack, "tree long, id long, label long, x array<long>").checkpoint()
    trees = trees.coalesce(TASKS) if parts > TASKS else trees
    marked = rows.where("anchor")
    blocks = 1 + marked.count() // ANCHORS

    def first(block: pd.DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows over all tasks, with their ``rank``."""
        sent = spark.sparkContext.broadcast(block)
        found = trees.mapInPandas(lambda batches: _look(batches, sent.value, k, same_label), "anchor_id long, positive_id long, found long, score long")
        rank = F.row_number().over(W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for b in range(blocks):
        block = marked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).select("id", "label", "x").toPandas()
        if not len(block):
            continue
        every = [(0, -(1 << 63), (1 << 63) - 1)]
        near = first(block.assign(asked=[every] * len(block)), positives, True).select("anchor_id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
        asked: dict[int, list[tuple[int, int, int]]] = {}
        for r in near.collect():
            least, most = -(-window[0] * r["positive_score"] // 100), window[1] * r["positive_score"] // 100
            if least <= most:
                asked.setdefault(r["anchor_id"], []).append((r["positive_id"], least, most))
        block = block[block["id"].isin(list(asked))]
        if len(block):
            far = first(block.assign(asked=[asked[i] for i in block["id"].tolist()]), negatives, False)
            joined = far.join(F.broadcast(near), ["anchor_id", "positive_id"])
            out = out.union(joined.select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return out
