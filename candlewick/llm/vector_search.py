"""Nearest vectors by inner product: inverted lists scanned dimension by dimension.

Vectors are extended by one component that gives all of them the same length, so
the largest inner product becomes the smallest distance. A random rotation spreads
that distance evenly over the dimensions; what a few of them add up to then tells
how large it will be, and most candidates are given up after the first columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import in_slices, saved

#: Vectors on which the lists are fitted, and those of them that give a query its first bound.
SAMPLE, FIRST = 20_000, 4_000
#: Vectors of a list on average, centres of each level at most, and rows and queries that one task compares.
LIST, CENTRES, PART = 4_096, 256, 8_192
#: Columns summed up between two tests, how often a test gives up a candidate wrongly, and the
#: share of candidates left from which on they are followed one by one.
COLUMNS, ERROR, FEW = 16, 0.001, 0.05


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(3).standard_normal((size, size)))[0]


def fit_centres(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """`count` centres by k-means."""
    centres = sample[np.random.default_rng(4).choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * sample @ centres.T, axis=1)
        members = np.bincount(nearest, minlength=count)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, sample)
        centres = np.where(members[:, None] > 0, total / np.maximum(members, 1)[:, None], centres)
    return centres


@dataclass
class Lists:
    """Inverted lists with centres on two levels: each is the sum of a coarse and a fine one.

    A few hundred centres so make tens of thousands of lists, and the distances
    to all of them come from the products with these few.
    """

    coarse: np.ndarray
    fine: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, count: int) -> Lists:
        coarse = fit_centres(points, count)
        nearest = np.argmin((coarse**2).sum(1) - 2 * points @ coarse.T, axis=1)
        return cls(coarse, fit_centres(points - coarse[nearest], count))

    @property
    def count(self) -> int:
        return len(self.coarse) * len(self.fine)

    def of(self, points: np.ndarray) -> np.ndarray:
        """The list of each point: that of the nearest coarse centre and, from there, of the nearest fine one."""
        first = np.argmin((self.coarse**2).sum(1) - 2 * points @ self.coarse.T, axis=1)
        second = np.argmin((self.fine**2).sum(1) - 2 * (points - self.coarse[first]) @ self.fine.T, axis=1)
        return first * len(self.fine) + second

    def nearest_first(self, queries: np.ndarray) -> np.ndarray:
        """All lists for each query, by the distance of their centres."""
        weight = ((self.coarse[:, None] + self.fine) ** 2).sum(2)
        distance = weight - 2 * ((queries @ self.coarse.T)[:, :, None] + (queries @ self.fine.T)[:, None])
        return np.argsort(distance.reshape(len(queries), -1), axis=1)


def as_query(vectors: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Rotated vectors whose further component is zero."""
    return vectors @ turn[:-1]


def extended(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that makes their length `longest`."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.hstack([vectors, rest[:, None]])


def largest_shares(size: int) -> np.ndarray:
    """For each number of columns, the share of a distance that they hold at most, but for ERROR of all random rotations."""
    squares = np.random.default_rng(7).standard_normal((20_000, size)) ** 2
    held = np.quantile(np.cumsum(squares, axis=1) / squares.sum(1, keepdims=True), 1 - ERROR, axis=0)
    held[-1] = 1
    return np.concatenate([[0], held])


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T


def scan_list(queries: np.ndarray, rows: np.ndarray, bound: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) of a list whose squared distance may be within the query's bound.

    Both are rotated, and single precision is enough here. After every block of
    columns a test gives up the candidates whose partial distance is larger than
    these columns would hold of a distance within the bound. While many are left,
    all are followed, as one matrix product.
    """
    size, seen, bound = rows.shape[1], 0, bound * 1.0001
    partial = np.zeros((len(queries), len(rows)), np.float32)
    while True:
        columns = slice(seen, seen + COLUMNS)
        partial += squared_distances(queries[:, columns], rows[:, columns])
        seen = min(seen + COLUMNS, size)
        stays = partial <= (bound * shares[seen])[:, None]
        if seen == size or np.count_nonzero(stays) < FEW * stays.size:
            break
    query, row = np.nonzero(stays)
    partial = partial[query, row]
    while seen < size:
        columns = slice(seen, seen + COLUMNS)
        partial = partial + ((queries[query, columns] - rows[row, columns]) ** 2).sum(1)
        seen = min(seen + COLUMNS, size)
        alive = partial <= bound[query] * shares[seen]
        query, row, partial = query[alive], row[alive], partial[alive]
    return query, row


def first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best of each group, ties to the smaller id."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def probes_for(recall: float, points: np.ndarray, sought: np.ndarray, lists: Lists, k: int) -> int:
    """Lists to search so that this share of the true nearest is found, measured on the fitted sample.

    `sought` are the same vectors as `points`, extended as queries are.
    """
    chosen = np.random.default_rng(6).permutation(len(points))[:300]
    distance = (points**2).sum(1) - 2 * sought[chosen] @ points.T
    distance[np.arange(len(chosen)), chosen] = np.inf
    near = np.argsort(distance, axis=1)[:, : min(k, len(points) - 1)]
    order = np.argsort(lists.nearest_first(sought[chosen]), axis=1)
    needed = np.sort(order[np.arange(len(chosen))[:, None], lists.of(points)[near]], axis=None)
    return int(needed[int(recall * (len(needed) - 1))]) + 1 if len(needed) else lists.count


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, list_rows: int = LIST) -> DataFrame:
    """The k rows of `vectors` with the largest inner product for each of `queries`.

    Both have (vec_id, embedding). Returns (query_id, rank, vec_id, score), best
    first, ties to the smaller vec_id; a row with the query's own id is left out.
    The score is the inner product of the given components in double precision.
    Null or zero vectors, those with a null or non-finite component, and those
    whose length is not the most common one, take no part. Equal vectors are
    searched as one, of which the k + 1 smallest ids are enough. Rows that repeat
    an id and vector count once; of queries that share an id, the one with the
    least vector counts. Other columns are ignored.

    Lists are fitted on at most SAMPLE vectors, and every vector is in one of
    them. They hold about `list_rows` vectors each. A query searches its closest
    lists: as many as find `recall` of the true nearest within the sample, and
    more where these hold few vectors.
    """
    spark = vectors.sparkSession
    fit = F.col("embedding").isNotNull() & F.expr(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    )

    def usable(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(fit).where("vec_id is not null")

    length = F.expr("aggregate(embedding, 0D, (s, x) -> s + x * x)")
    distinct = saved(
        usable(vectors).distinct().groupBy("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("salt"))
        .agg(F.slice(F.sort_array(F.collect_list("vec_id")), 1, k + 1).alias("ids"))
        .groupBy("embedding").agg(F.slice(F.sort_array(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids")),
        "distinct-vectors",
    )
    common = distinct.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("rows"), F.max(length).alias("longest")).orderBy(F.desc("rows"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], result)
    size, rows, longest = common["size"], common["rows"], float(np.sqrt(common["longest"]))
    distinct = distinct.where(F.size("embedding") == size)
    sample = distinct.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE).toPandas()["embedding"]
    turn, shares = rotation(size + 1), largest_shares(size + 1)
    fitted = np.stack(sample.to_list())
    points = extended(fitted, longest) @ turn
    lists = Lists.fit(points, int(min(CENTRES, len(points), np.ceil(np.sqrt(rows / list_rows)))))
    probes = probes_for(recall, points, as_query(fitted, turn), lists, k)
    first, first_list = points[:FIRST].astype(np.float32), lists.of(points[:FIRST])

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().reshape(-1, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = lists.of(extended(matrix(batch["embedding"]), longest) @ turn)
                yield pa.record_batch([pa.array(near, pa.int64()), batch["embedding"], batch["ids"]], ["list", "embedding", "ids"])

    placed = saved(distinct.mapInArrow(place, "list long, embedding array<double>, ids array<long>"), "vector-lists")
    counted = placed.groupBy("list").agg(F.count("*").alias("rows"))
    held = np.zeros(lists.count, np.int64)
    for row in counted.collect():
        held[row["list"]] = row["rows"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each list that a query is compared with.

        Its bound comes from the sample's vectors in these lists: 2k of them are at least as near, so k others are
        found even if tests give up some wrongly.
        """
        for batch in in_slices(batches, max(1, min(2000, 4_000_000 // lists.count))):
            if not batch.num_rows:
                continue
            sought = as_query(matrix(batch["embedding"]), turn)
            order = lists.nearest_first(sought)
            before = np.cumsum(held[order], axis=1) - held[order]
            wanted = ((np.arange(lists.count) < probes) | (before < 4 * k)) & (held[order] > 0)
            which, rank = np.nonzero(wanted)
            searched = np.zeros(wanted.shape, bool)
            searched[which, order[which, rank]] = True
            bound = np.full(len(sought), np.inf)
            if len(first) > 2 * k:
                distance = np.where(searched[:, first_list], squared_distances(sought.astype(np.float32), first), np.inf)
                bound = np.partition(distance, 2 * k, axis=1)[:, 2 * k].astype(float)
            taken = pa.array(which)
            yield pa.record_batch(
                [pa.array(order[which, rank]), batch["vec_id"].take(taken), pa.array(bound[which]), batch["embedding"].take(taken)],
                ["list", "query_id", "bound", "embedding"],
            )

    def scan(asked: pa.Table, part: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if part.num_rows:
            rows = matrix(part["embedding"].combine_chunks())
            copies = part["ids"].combine_chunks()
            starts, ids = copies.offsets.to_numpy(), copies.values.to_numpy()
            turned = (extended(rows, longest) @ turn).astype(np.float32)
            for at in range(0, asked.num_rows, 512):
                some = asked.slice(at, 512)
                given, own = matrix(some["embedding"].combine_chunks()), some["query_id"].to_numpy()
                query, row = scan_list(as_query(given, turn).astype(np.float32), turned, some["bound"].to_numpy(), shares)
                score = np.einsum("ij,ij->i", given[query], rows[row])
                best = first_of_each(query, score, ids[starts[row]], k + 1)
                query, row, score = query[best], row[best], score[best]
                count = starts[row + 1] - starts[row]
                taken = np.repeat(np.arange(len(row)), count)
                vec_id = ids[starts[row[taken]] + np.arange(len(taken)) - np.repeat(np.cumsum(count) - count, count)]
                query, score = query[taken], score[taken]
                other = vec_id != own[query]
                query, score, vec_id = query[other], score[other], vec_id[other]
                best = first_of_each(query, score, vec_id, k)
                found.append((own[query[best]], vec_id[best], score[best]))
        columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    once = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).where(F.size("embedding") == size)
    asked = saved(once.mapInArrow(probe, "list long, query_id long, bound double, embedding array<double>"), "list-queries")
    # A list and its queries are cut into parts, and each pair of parts is a task's work. There are at most CENTRES squared lists.
    cuts = F.broadcast(counted.join(asked.groupBy("list").agg(F.count("*").alias("queries")), "list").select(
        "list", F.ceil(F.col("rows") / PART).alias("parts"), F.ceil(F.col("queries") / PART).alias("shares")
    ))

    def dealt(frame: DataFrame, own: str, whole: str, other: str, others: str, key: str) -> DataFrame:
        cut = frame.join(cuts, "list").withColumn(own, F.pmod(F.xxhash64(key), F.col(whole)))
        return cut.withColumn(other, F.explode(F.expr(f"sequence(0L, {others} - 1)"))).drop("parts", "shares").groupBy("list", "part", "share")

    found = dealt(asked, "share", "shares", "part", "parts", "query_id").cogroup(dealt(placed, "part", "parts", "share", "shares", "embedding")).applyInArrow(
        scan, "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
