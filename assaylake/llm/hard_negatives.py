"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Rows are packed into R-trees of bounded size (sort-tile-recursive), each a single binary value. Anchors
visit every tree in blocks; within a tree, a best-first queue follows the boxes that can still hold a
wanted score.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.llm.storage import stored
from assaylake.llm.vectors import of_one_length, scaled_down

#: Rows of a tree, rows of a leaf, and boxes below one box of the next level.
TREE_ROWS, LEAF_ROWS, FANOUT = 16_384, 128, 16
#: Anchors that visit a tree together.
ANCHOR_ROWS = 1_024
#: More tasks than this don't write trees; each then packs several, one after another.
MOST_TASKS = 10_000
#: Scaled components up to this size have exact inner products in double precision, for up to 2,048 of them.
LARGEST = 2**21


def _tiled(keys: np.ndarray, rows: np.ndarray, column: int, leaves: int) -> Iterator[np.ndarray]:
    """Sort rows by one column, cut them into slabs of whole leaves, and do the same in each with the next column."""
    if leaves <= 1 or column == keys.shape[1]:
        yield rows
        return
    rows = rows[np.argsort(keys[rows, column], kind="stable")]
    left = min(keys.shape[1] - column, max(1, leaves.bit_length() - 1))
    slab = -(-leaves // max(2, round(leaves ** (1 / left))))
    for at in range(0, len(rows), slab * LEAF_ROWS):
        part = rows[at : at + slab * LEAF_ROWS]
        yield from _tiled(keys, part, column + 1, -(-len(part) // LEAF_ROWS))


class PackedTree:
    """Rows in tile order with the bounding boxes of their leaves and of all levels above; the label is a side of a box too."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        spread = np.argsort(-points.var(0), kind="stable")
        order = np.concatenate(list(_tiled(np.column_stack([labels, points[:, spread]]), np.arange(len(ids)), 0, -(-len(ids) // LEAF_ROWS))))
        self.ids, self.labels, self.points = ids[order], labels[order], points[order].astype(np.float64)
        sides = np.column_stack([self.labels, self.points])
        self.levels = [self._boxes(sides, sides, LEAF_ROWS)]
        while len(self.levels[-1][0]) > 1:
            self.levels.append(self._boxes(*self.levels[-1], FANOUT))

    @staticmethod
    def _boxes(low: np.ndarray, high: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.arange(0, len(low), size)
        return np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)

    def best(self, anchor: int, label: int, query: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
        """For each score window from ``low`` to ``high``, its first ``k`` rows of the same or of other labels, without the anchor.

        Rows are (minus score, id), the smallest first. Each coordinate's range in a box gives a range of
        products, their sums the range of scores. Boxes wait in a queue, the one with the highest possible score
        first. One is dropped when it lies outside all windows or strictly below the k-th best row of each.
        """
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        found: list[list[tuple[int, int]]] = [[] for _ in low]
        floor = low.astype(np.float64)

        def open_boxes(level: int, first: int, end: int) -> Iterator[tuple[float, int, int]]:
            lows, highs = (side[first:end] for side in self.levels[level])
            most = highs[:, 1:] @ up + lows[:, 1:] @ down
            least = lows[:, 1:] @ up + highs[:, 1:] @ down
            may = (lows[:, 0] <= label) & (label <= highs[:, 0]) if same else (lows[:, 0] != label) | (highs[:, 0] != label)
            may &= ((most[:, None] >= floor) & (least[:, None] <= high)).any(1)
            return ((-most[i], level, first + i) for i in np.flatnonzero(may).tolist())

        queue = list(open_boxes(len(self.levels) - 1, 0, 1))
        while queue:
            bound, level, box = heapq.heappop(queue)
            if -bound < floor.min():
                break
            if level:
                for below in open_boxes(level - 1, box * FANOUT, (box + 1) * FANOUT):
                    heapq.heappush(queue, below)
                continue
            rows = slice(box * LEAF_ROWS, (box + 1) * LEAF_ROWS)
            scores = self.points[rows] @ query
            fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != anchor) & (scores >= floor.min())
            if not fits.any():
                continue
            scores, ids = scores[fits], self.ids[rows][fits]
            for w in np.flatnonzero(((scores[:, None] >= floor) & (scores[:, None] <= high)).any(0)).tolist():
                inside = (scores >= floor[w]) & (scores <= high[w])
                found[w] = heapq.nsmallest(k, found[w] + list(zip((-scores[inside]).astype(np.int64).tolist(), ids[inside].tolist())))
                if len(found[w]) == k:
                    floor[w] = max(floor[w], -found[w][-1][0])
        return found


def _as_bytes(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _from_bytes(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """The rows of each partition as binary values, each a run of up to ``size`` rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def packed(at_least: int) -> Iterator[pa.RecordBatch]:
            nonlocal waiting
            while sum(map(len, waiting)) >= at_least:
                table = pa.Table.from_batches(waiting)
                run = table.slice(0, size).combine_chunks().to_batches()[0]
                waiting = table.slice(size).to_batches()
                yield pa.RecordBatch.from_arrays([pa.array([_as_bytes(run)], pa.binary())], names=[name])

        for batch in batches:
            waiting.append(batch)
            yield from packed(size)
        yield from packed(1)

    return rows.mapInArrow(pack, f"{name} binary")


def _search(trees: DataFrame, anchors: DataFrame, same: bool, k: int, scale: int) -> DataFrame:
    """The best rows of each tree for each anchor and score window, as ``anchor_id, at, score, found_id``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree = None, None
        for batch in batches:
            for packed, block in zip(batch.column("tree"), batch.column("anchors")):
                if packed.as_py() != last:
                    last = packed.as_py()
                    rows = _from_bytes(last)
                    tree = PackedTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), scaled_down(rows["embedding"], scale, LARGEST))
                asked = _from_bytes(block.as_py())
                queries = scaled_down(asked["embedding"], scale, LARGEST).astype(np.float64)
                rows = []
                for n, (anchor, label, low, high) in enumerate(zip(*(asked[c].to_pylist() for c in ("vec_id", "label", "low", "high")))):
                    best = tree.best(anchor, label, queries[n], same, np.array(low, np.float64), np.array(high, np.float64), k)
                    rows += [(anchor, w, -score, found) for w, window in enumerate(best) for score, found in window]
                columns = list(zip(*rows)) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                    names=["anchor_id", "at", "score", "found_id"],
                )

    # Every anchor has to meet every tree; they do so as blocks, whose number is a small part of the rows'.
    found = trees.crossJoin(anchors).mapInArrow(search, "anchor_id long, at int, score long, found_id long")
    order = Window.partitionBy("anchor_id", "at").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score closest below the positive.

    ``vectors`` needs ``vec_id`` (unique integers), ``embedding`` and ``label`` (integers); other columns are
    ignored. Each component x becomes ``floor(scale * x)``; a score is the inner product with the
    anchor, higher first, ties by smaller id. An anchor's positives are its first rows of the same label;
    negatives are the first rows of other labels with a score within ``percent`` of the positive's. An anchor
    with fewer of either returns those it has.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Rows take no part if
    their id, label or vector is null, or the vector is empty, holds a null or non-finite number or is not as
    long as that of the smallest id. Of repeated rows each can be found; an anchor's id stands for its least
    row and is never its own positive. An empty table gives an empty result.
    """
    usable = of_one_length(vectors.where("label is not null and vec_id is not null"))
    plain = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("asks"))
    n_trees = -(-plain.count() // TREE_ROWS)
    # Rows of a label, and of those the ones that lie close in the first direction, share a tree.
    near = plain.select("vec_id", "label", "embedding").repartitionByRange(max(1, min(n_trees, MOST_TASKS)), "label", F.col("embedding")[0], "vec_id")
    trees = stored(_packed(near, TREE_ROWS, "tree"), "vector_trees")

    anchors = stored(plain.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "anchors")
    everything = F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high")
    blocks = stored(_packed(anchors.select("*", *everything), ANCHOR_ROWS, "anchors"), "anchor_blocks")
    best = stored(_search(trees, blocks, True, positives, scale), "positives")

    # Scores are whole numbers, so the window's borders are too.
    low, high = (F.lit(p) * F.col("score") / 100 for p in percent)
    wanted = best.select("anchor_id", F.struct("rank", F.ceil(low).cast("double").alias("low"), F.floor(high).cast("double").alias("high")).alias("window"))
    windows = wanted.groupBy("anchor_id").agg(F.array_sort(F.collect_list("window")).alias("windows"))
    asked = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id", "label", "embedding", F.col("windows.low").alias("low"), F.col("windows.high").alias("high")
    )
    found = _search(trees, stored(_packed(asked, ANCHOR_ROWS, "anchors"), "anchor_blocks"), False, negatives, scale)
    positive = best.select("anchor_id", (F.col("rank") - 1).alias("at"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "at"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
