"""Hard negatives: rows of other labels that score just below an anchor's positives.

Every task packs its rows into the boxes of an R-tree, sorted coordinate by
coordinate (sort-tile-recursive). From a box's bounds follows an interval for the
inner product of any of its rows with an anchor. A queue opens the most promising
box first, and boxes are left closed whose interval misses the wanted scores or
ends below the best scores found so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import saved

#: Rows of a box, rows of a tree, and anchors that one task compares with a tree.
BOX, TREE, ANCHORS = 128, 8_192, 4_096
#: Anchors that share a queue.
TOGETHER = 256


def packed_boxes(vectors: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Rows of each box: slabs by label first, then by one coordinate after another, the most varied first."""
    slabs = [np.argsort(labels, kind="stable")]
    slabs = [part for slab in slabs for part in np.split(slab, np.flatnonzero(np.diff(labels[slab])) + 1)]
    boxes, coordinates = [], np.argsort(-vectors.var(axis=0))
    for slab in slabs:
        parts = [slab]
        for coordinate in coordinates:
            if max(map(len, parts)) <= BOX:
                break
            cut = []
            for part in parts:
                # As many slabs as leave equal numbers of boxes to the coordinates that follow.
                boxes_left = -(-len(part) // BOX)
                pieces = min(boxes_left, max(2, round(boxes_left**0.5)))
                ordered = part[np.argsort(vectors[part, coordinate], kind="stable")]
                cut += np.array_split(ordered, pieces) if boxes_left > 1 else [part]
            parts = cut
        boxes += [piece for part in parts for piece in np.array_split(part, -(-len(part) // BOX))]
    return boxes


@dataclass
class Tree:
    """Boxes of rows with their bounds."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    boxes: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def pack(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
        boxes = packed_boxes(vectors, labels)
        return cls(ids, labels, vectors, boxes, np.stack([vectors[b].min(0) for b in boxes]), np.stack([vectors[b].max(0) for b in boxes]))

    def search(self, anchors: np.ndarray, own: np.ndarray, label: np.ndarray, floor: np.ndarray, ceiling: np.ndarray, same: bool, k: int) -> tuple[np.ndarray, ...]:
        """(anchor, window, row, score) of at least the k best rows in each window of scores, ties at the k-th included.

        `floor` and `ceiling` hold a row of windows for each anchor. Only rows of
        the `same` label as the anchor are wanted, or only others; never its own.
        """
        found = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
        box_label = np.array([self.labels[box[0]] for box in self.boxes])
        for at in range(0, len(anchors), TOGETHER):
            some = slice(at, at + TOGETHER)
            sought, up, down = anchors[some], np.maximum(anchors[some], 0), np.minimum(anchors[some], 0)
            greatest, least = up @ self.high.T + down @ self.low.T, up @ self.low.T + down @ self.high.T
            low, high = floor[some], ceiling[some]
            best = np.full((*low.shape, k), -np.inf)
            open_ = ((label[some][:, None] == box_label) == same) & (greatest >= low.min(1)[:, None]) & (least <= high.max(1)[:, None])
            queue = [(-top, box) for box, top in enumerate(np.where(open_, greatest, -np.inf).max(0)) if top > -np.inf]
            heapq.heapify(queue)
            while queue:
                _, box = heapq.heappop(queue)
                kth = best[:, :, -1]
                asking = np.flatnonzero(open_[:, box] & (greatest[:, box] >= kth.min(1)))
                if not len(asking):
                    continue
                rows = self.boxes[box]
                score = sought[asking] @ self.vectors[rows].T
                fits = (score[:, None] >= np.maximum(low, kth)[asking][:, :, None]) & (score[:, None] <= high[asking][:, :, None])
                fits &= (self.ids[rows] != own[some][asking][:, None])[:, None]
                who, window, row = np.nonzero(fits)
                if not len(who):
                    continue
                value = score[who, row]
                found.append((asking[who] + at, window, rows[row], value))
                hit = np.unique(who)
                merged = np.concatenate([best[asking[hit]], np.where(fits[hit], score[hit][:, None], -np.inf)], axis=2)
                best[asking[hit]] = -np.sort(-np.partition(merged, merged.shape[2] - k, axis=2)[:, :, -k:], axis=2)
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def best_rows(anchors: DataFrame, trees: DataFrame, tree_count: int, anchor_parts: int, size: int, same: bool, k: int) -> DataFrame:
    """(anchor_id, window, vec_id, score): the k best rows of each anchor's windows in every tree.

    `anchors` has (vec_id, label, embedding, floor, ceiling), the last two arrays with a value for each window.
    """

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        columns = ["anchor_id", "window", "vec_id", "score"]
        if not asked.num_rows or not rows.num_rows:
            return pa.table([pa.array([], kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.float64())], columns)
        ids, own = rows["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        tree = Tree.pack(ids, rows["label"].to_numpy(), matrix(rows["embedding"], size))
        windows = len(asked["floor"][0])
        anchor, window, row, score = tree.search(
            matrix(asked["embedding"], size), own, asked["label"].to_numpy(), matrix(asked["floor"], windows), matrix(asked["ceiling"], windows), same, k
        )
        order = np.lexsort((ids[row], -score, window, anchor))
        group = (anchor * windows + window)[order]
        kept = order[np.arange(len(order)) - np.searchsorted(group, group) < k]
        return pa.table([pa.array(own[anchor[kept]]), pa.array(window[kept]), pa.array(ids[row[kept]]), pa.array(score[kept])], columns)

    # Every anchor meets every tree, in blocks of both; a block of anchors is sent once to each tree.
    def numbers(count: int) -> F.Column:
        return F.explode(F.expr(f"sequence(0L, {count - 1}L)"))

    dealt = anchors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(anchor_parts))).withColumn("tree", numbers(tree_count))
    copied = trees.withColumn("part", numbers(anchor_parts))
    return dealt.groupBy("tree", "part").cogroup(copied.groupBy("tree", "part")).applyInArrow(search, "anchor_id long, window long, vec_id long, score double")


def mine_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
) -> DataFrame:
    """Hard negatives of each anchor: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `vectors` has (vec_id, embedding, label); `anchors` has the vec_id of some of
    its rows. A score is the inner product with the anchor. An anchor's positives
    are its best `positives` other rows of the same label. For each of them come
    the best `negatives` rows of other labels whose score is `low_percent` to
    `high_percent` of the positive's; ties go to the smaller vec_id.

    Rows with a null id or label, or a null vector or component, or one that
    isn't finite, take no part, nor do vectors whose length is not the most common
    one. Rows that repeat an id count once, the one with the smallest label and
    vector. Other columns are ignored. Scores of whole numbers are exact.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and label is not null and embedding is not null"
    ).where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    once = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    rows = saved(once.withColumn("size", F.size("embedding")), "vectors")
    common = rows.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    if common is None or not common["size"]:
        return spark.createDataFrame([], result)
    size, rows = common["size"], rows.where(F.col("size") == common["size"]).drop("size")
    # Of equal vectors with one label, no search needs more than its number of answers and the anchor itself.
    copies = Window.partitionBy("label", "embedding").orderBy("vec_id")
    apart = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= max(positives, negatives) + 1).drop("copy")
    tree_count = -(-common["count"] // TREE)
    trees = saved(apart.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(tree_count))), "trees")
    asked = saved(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"), "anchors")
    anchor_parts = max(1, -(-asked.count() // ANCHORS))
    infinity = F.lit(float("inf"))

    def first(found: DataFrame, key: list[str], k: int) -> DataFrame:
        best = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    whole = asked.withColumn("floor", F.array(-infinity)).withColumn("ceiling", F.array(infinity))
    liked = saved(first(best_rows(whole, trees, tree_count, anchor_parts, size, True, positives), ["anchor_id"], positives), "positives")
    scores = liked.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("rank", "score")).alias("liked"))
    # A window for each positive; where there are fewer, windows that hold no score. Scores are compared in hundredths.
    place = F.sequence(F.lit(1), F.lit(positives))

    def bound(percent: int, missing: float) -> F.Column:
        of = F.transform(place, lambda rank: F.filter("liked", lambda p: p["rank"] == rank))
        return F.transform(of, lambda p: F.coalesce(F.get(p, F.lit(0))["score"] * percent, F.lit(missing)))

    hundredfold = F.transform("embedding", lambda x: x * 100)
    windows = asked.join(scores, "vec_id").select(
        "vec_id", "label", hundredfold.alias("embedding"), bound(low_percent, float("inf")).alias("floor"), bound(high_percent, float("-inf")).alias("ceiling")
    )
    hard = first(best_rows(windows, trees, tree_count, anchor_parts, size, False, negatives), ["anchor_id", "window"], negatives)
    named = liked.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.withColumnRenamed("vec_id", "negative_id").join(named, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", (F.col("score") / 100).alias("negative_score")
    )
