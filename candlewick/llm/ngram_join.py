"""Near-duplicate texts: a Jaccard similarity join on word n-grams by chosen paths.

Each set of n-grams is embedded as `COORDINATES` minimum hashes, on any of which two
sets agree with a chance equal to their similarity. The join splits the sets into
buckets by one sampled coordinate, compares small buckets by brute force and splits
large ones again. Several runs with other coordinates reach the recall asked for.
What the buckets suggest is then checked exactly on the n-grams themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.llm.tables import in_slices, saved
from candlewick.llm.vocab import Memo, release_vocabularies

COORDINATES = 64
#: Sets of a bucket that are compared by brute force, and sets and n-grams of a block in the exact check.
BUCKET = 400
BLOCK, BLOCK_GRAMS = 1_000, 1_000_000
#: Sets among which the pivot of a large bucket is chosen.
CANDIDATES = 32
#: Levels of splits over which a pair is sure to meet with the recall asked for.
LEVELS = 3
#: Estimated similarities from which two sets go on to the exact check, in small
#: buckets and against the pivot of a large one; and from which a set leaves a large
#: bucket. A partner of such a set is at most 0.2 farther from the pivot than the set
#: is, so it goes on to the exact check with it.
CLOSE, NEAR_PIVOT, AT_PIVOT = 0.6, 0.4, 0.7

RANDOM = np.random.default_rng(5)
FACTORS = RANDOM.integers(1 << 62, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
WORDS = Memo(xxhash.xxh64_intdigest, 1 << 16)


def ngrams(text: str, n: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of white-space separated words; of a shorter text, of all its words."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        grams = (grams ^ (grams >> np.uint64(31))) * STEP + hashed[k : len(words) - n + 1 + k]
    return np.unique(grams ^ (grams >> np.uint64(32)))


def minimum_hashes(grams: np.ndarray) -> np.ndarray:
    """The embedding of a set: its smallest value under each of the hash functions."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 1024):
        np.minimum(least, (grams[at : at + 1024] * FACTORS[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def embed(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, same, size, hashes): `same` is equal for equal sets of n-grams; it is null for texts without words."""

    def embed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_vocabularies()
        for batch in in_slices(batches):
            found = [ngrams(text, n) for text in batch["text"].to_pylist()]
            same = pa.array([set_digest(grams) for grams in found], pa.binary())
            hashes = pa.array([minimum_hashes(grams) if len(grams) else None for grams in found], pa.list_(pa.int32()))
            yield pa.record_batch([batch["doc_id"], same, pa.array(list(map(len, found)), pa.int64()), hashes], ["doc_id", "same", "size", "hashes"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(embed_texts, "doc_id long, same binary, size long, hashes array<int>")


def set_digest(grams: np.ndarray) -> bytes | None:
    return xxhash.xxh128_digest(grams.tobytes()) if len(grams) else None


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with one key, from rows that arrive in order of it."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
        keys = rows[key].to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()] if len(keys) else [0]
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            yield rows.slice(low, high - low)
        held = rows.slice(edges[-1])
    if held is not None and held.num_rows:
        yield held


def smallest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected with."""
    label = np.arange(len(linked))
    while True:
        reached = np.where(linked, label[None, :], len(linked)).min(axis=1)
        lower = np.minimum(label, reached)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (a, b) that connect the sets of each small bucket whose embeddings are close."""
    edges: list[tuple[np.ndarray, np.ndarray]] = []
    for bucket in groups(batches, "path"):
        ids = bucket["node"].to_numpy()
        hashes = bucket["hashes"].combine_chunks().flatten().to_numpy().reshape(len(ids), COORDINATES)
        close = (hashes[:, None] == hashes[None]).sum(axis=2) >= CLOSE * COORDINATES
        first = smallest_linked(close)
        other = first != np.arange(len(ids))
        edges.append((ids[other], ids[first[other]]))
        if len(edges) >= 5000:
            yield pa.record_batch([pa.array(np.concatenate(side)) for side in zip(*edges, strict=True)], ["a", "b"])
            edges = []
    if edges:
        yield pa.record_batch([pa.array(np.concatenate(side)) for side in zip(*edges, strict=True)], ["a", "b"])


def agreement(left: str, right: str) -> F.Column:
    """Share of coordinates on which two embeddings agree."""
    return F.expr(f"aggregate(zip_with({left}, {right}, (x, y) -> int(x = y)), 0, (s, x) -> s + x) / {COORDINATES}")


def most_central(candidates: pa.Table) -> pa.Table:
    """Of some sets of one bucket, the one that is most similar to the others."""
    hashes = candidates["hashes"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    best = int((hashes[:, None] == hashes[None]).sum(axis=(1, 2)).argmax())
    return candidates.slice(best, 1).select(["path", "node", "hashes"]).rename_columns(["path", "pivot", "pivot_hashes"])


def runs_for(similarity: float, recall: float) -> int:
    """Runs after which a pair just at `similarity` has met with a chance of `recall`, over LEVELS splits.

    A split draws one coordinate, and a second one so often that a similar pair
    stays together in one branch on average.
    """
    second = min(1.0, 1 / similarity - 1)
    stays = similarity + second * similarity * (1 - similarity)
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity * stays**LEVELS))


def close_pairs(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Edges (a, b) that connect all sets which may be similar; `sets` has (node, hashes)."""
    members = sets.select("node", F.posexplode(F.slice("hashes", 1, runs_for(similarity, recall))).alias("run", "value")).select(
        "node", F.xxhash64("run", "value").alias("path")
    )
    # Of a bucket's sets, those with the smallest draws are candidates for its pivot: the same ones in all buckets.
    draw = F.pmod(F.xxhash64("hashes"), F.lit(1 << 30))
    second = int(min(1.0, 1 / similarity - 1) * 1000)
    edges = None
    while True:
        sizes = members.groupBy("path").agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1")
        bucketed = saved(members.join(sizes, "path").join(sets, "node"), "buckets")
        small = bucketed.where(F.col("size") <= BUCKET).select("path", "node", "hashes")
        found = small.repartition("path").sortWithinPartitions("path", "node").mapInArrow(compare_buckets, "a long, b long")
        edges = found if edges is None else edges.union(found)
        large = bucketed.where(F.col("size") > BUCKET)
        if large.isEmpty():
            return edges
        # A large bucket is compared with its most central set. Those that are nearly equal to it leave; the rest is split again.
        candidates = large.where((draw < F.lit(CANDIDATES << 30) / F.col("size")) | (F.col("node") == F.col("first"))).select("path", "node", "hashes")
        pivots = candidates.groupBy("path").applyInArrow(most_central, "path long, pivot long, pivot_hashes array<int>")
        compared = saved(large.join(pivots, "path").withColumn("agree", agreement("hashes", "pivot_hashes")), "compared")
        edges = edges.union(compared.where(F.col("agree") >= NEAR_PIVOT).select(F.col("node").alias("a"), F.col("pivot").alias("b")))
        draws = f"if(pmod(xxhash64(path, 0), 1000) < {second}, array(xxhash64(path, 1), xxhash64(path, 2)), array(xxhash64(path, 1)))"
        members = compared.where(F.col("agree") < AT_PIVOT).select("node", "hashes", F.explode(F.expr(draws)).alias("draw")).select(
            "node", F.expr(f"xxhash64(draw, hashes[pmod(draw, {COORDINATES})])").alias("path")
        )


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values := np.concatenate(sets), kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = np.cumsum(new & shared)[shared] - 1, owner[shared]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [at, at + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[low:high], column[low:high] - at] = 1
        total += has @ has.T
    return total


def similar_sets(docs: DataFrame, clusters: DataFrame, n: int, similarity: float) -> DataFrame:
    """(node, linked, links) by exact comparison within clusters (doc_id, node, same, size, copies, cluster).

    Large clusters are cut into blocks, and every pair of blocks is a task's work
    of its own, so each pair of sets is compared once.
    """

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [ngrams(text, n) for text in batch["text"].to_pylist()]
            # Another row with the same id may hold another text.
            own = pa.array([set_digest(grams) == same for grams, same in zip(sets, batch["same"].to_pylist(), strict=True)], pa.bool_())
            columns = [*batch.columns[2:], pa.array([grams.tobytes() for grams in sets], pa.binary())]
            yield pa.record_batch(columns, [*batch.schema.names[2:], "grams"]).filter(own)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "task"):
            group = group.take(np.unique(group["node"].to_numpy(), return_index=True)[1])
            if group.num_rows < 2:
                continue
            sets = [np.frombuffer(s, np.uint64) for s in group["grams"].to_pylist()]
            nodes, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
            size = np.array([len(s) for s in sets])
            linked = common_counts(sets).astype(float) * (1 + similarity) >= similarity * (size[:, None] + size[None]) - 1e-6
            np.fill_diagonal(linked, False)
            if group["across"][0].as_py():
                linked &= block[:, None] != block[None]
            links, first = linked @ copies, smallest_linked(linked)
            some = links > 0
            yield pa.record_batch([pa.array(nodes[some]), pa.array(nodes[first[some]]), pa.array(links[some])], ["node", "linked", "links"])

    sizes = clusters.groupBy("cluster").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_GRAMS)).alias("blocks"))
    dealt = clusters.join(sizes, "cluster").withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    columns = "node long, cluster long, copies long, blocks long, block long"
    rows = texts.join(dealt, "doc_id").select("text", "same", "node", "cluster", "copies", "blocks", "block").distinct()
    tasks = rows.mapInArrow(collect_sets, f"{columns}, grams binary").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        "node", "copies", "block", (F.col("block") != F.col("other")).alias("across"), "grams",
    )
    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "node long, linked long, links long")


def near_duplicates(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Each document's class of near duplicates: (doc_id, class_id, n_links).

    Two texts are linked when the Jaccard similarity of their sets of word n-grams
    is at least `similarity`; a text of fewer than n words has one n-gram, of all
    its words. A class holds what links connect and is named by its smallest
    doc_id; `n_links` counts the other documents that a document is linked with.
    Null, empty and blank texts are linked with none. Rows that repeat an id
    count as documents of their own, whatever their texts. Other columns are ignored.

    `recall` is the chance that a pair just at `similarity` meets in some run,
    even if its buckets are split LEVELS times. Copies are compared once, for all
    of their group.
    """
    embedded = saved(embed(docs, n), "embedded")
    worded = embedded.where("same is not null")
    alike = saved(
        worded.groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("hashes").alias("hashes"))
        .withColumn("node", F.monotonically_increasing_id()), "alike",
    )
    clusters = connected_components(close_pairs(alike.select("node", "hashes"), similarity, recall)).withColumnRenamed("component", "cluster")
    similar = saved(similar_sets(docs, clusters.join(alike.drop("hashes"), "node"), n, similarity), "similar")
    classes = connected_components(similar.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    links = similar.groupBy("node").agg(F.sum("links").alias("links"))
    joined = alike.select("node", "same", "doc_id", "copies").join(links, "node", "left").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = joined.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    named = joined.join(names, "component").select("same", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return embedded.select("doc_id", "same").join(saved(named, "classes"), "same", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
