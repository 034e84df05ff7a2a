"""Mixing sources to target weights by fitting subset sums of document sizes.

A source contributes whole documents: all of them as often as its target allows,
then a part of them whose sizes add up to the rest. Documents of one size are
interchangeable for that sum, so it is fitted on the number of documents of each
size, and only then are documents drawn by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.repeated_passages import joined_texts
from candlewick.llm.tables import in_slices, saved
from candlewick.operators.ranking import global_row_number

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Largest remainder that is fitted exactly by dynamic programming, in words.
EXACT = 1 << 16
#: Parts into which the documents of one source and size are dealt before they are ranked.
SLOTS = 256
KEY = ["missing", "name"]


def count_words(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Runs of bytes other than ASCII white space in each of the texts that lie in a row."""
    inside = ~SPACE[text]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    begins = begins[begins < len(text)]
    first[begins] = inside[begins]
    return np.diff(np.searchsorted(np.flatnonzero(first), np.concatenate([[0], ends])))


def sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, missing, name, size): words of each text; `missing` tells a null source from an empty name."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            words = count_words(*joined_texts(batch["text"])) if batch.num_rows else np.empty(0, np.int64)
            yield pa.record_batch([*batch.columns[:3], pa.array(words, pa.int64())], ["doc_id", *KEY, "size"])

    known = docs.select(
        "doc_id", F.col("source").isNull().alias("missing"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return known.mapInArrow(measure, "doc_id long, missing boolean, name string, size long")


def share_out(sources: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Add `target` to (missing, name, source_size, ...): shares of the sum of sizes by weight.

    No target passes `most` times its source's size. What a source cannot take
    goes to the others by weight, until none is above its limit.
    """
    turn = F.lit(len(weights))
    weighted = saved(
        global_row_number(sources, [F.col("missing").asc(), F.col("name").asc()], "place")
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("place") - 1, turn) + 1).cast("int"))),
        "weighted-sources",
    )
    limit, level = F.col("source_size") * most, 0.0
    while True:
        full = limit < F.col("weight") * level
        open_weight = F.sum(F.when(~full, F.col("weight")))
        now = weighted.agg((F.try_divide(F.sum("source_size") - F.coalesce(F.sum(F.when(full, limit)), F.lit(0)), open_weight)).alias("level")).first()["level"]
        if now is None or now <= level:
            break
        level = now
    return weighted.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level)).drop("place", "weight")


def closest_sum(lengths: np.ndarray, spare: np.ndarray, budget: int) -> np.ndarray:
    """How many of each length add up to the largest sum that does not pass `budget`.

    Bounded knapsack: each length's spare documents are dealt into bundles of 1,
    2, 4, ... documents. For every sum, the first bundle that reaches it is kept,
    and what it adds to was reached before it.
    """
    taken = np.zeros(len(lengths), np.int64)
    reached, bundle = np.zeros(budget + 1, bool), np.full(budget + 1, -1, np.int32)
    reached[0] = True
    bundles: list[tuple[int, int]] = []
    for k in np.flatnonzero((lengths > 0) & (lengths <= budget)):
        left, count = min(int(spare[k]), budget // int(lengths[k])), 1
        while left and not reached[budget]:
            count = min(count, left)
            step = count * int(lengths[k])
            new = reached[: budget + 1 - step] & ~reached[step:]
            bundle[step:][new] = len(bundles)
            reached[step:] |= new
            bundles.append((int(k), count))
            left, count = left - count, count * 2
    total = int(np.flatnonzero(reached)[-1])
    while total:
        k, count = bundles[bundle[total]]
        taken[k] += count
        total -= count * int(lengths[k])
    return taken


def fit_source(lengths: np.ndarray, docs: np.ndarray, target: float, most: int) -> tuple[int, np.ndarray]:
    """(repeats, extra): every document is taken `repeats` times, and `extra` documents of each length once more.

    The extra documents come in equal shares from all lengths, as far as whole
    documents allow. Of what is left, long documents fill all but EXACT words,
    and dynamic programming fits the last part.
    """
    size = int(lengths @ docs)
    extra = np.zeros(len(lengths), np.int64)
    repeats = min(most, int(target // size)) if size else 0
    rest = round(target - repeats * size)
    if not size or repeats == most or not rest:
        return repeats, extra
    extra = np.minimum(docs, np.floor(docs * (rest / size)).astype(np.int64))
    left = max(0, rest - int(lengths @ extra))
    for k in np.argsort(-lengths):
        if left <= EXACT:
            break
        more = min(int(docs[k] - extra[k]), left // int(lengths[k])) if lengths[k] else 0
        extra[k] += more
        left -= more * int(lengths[k])
    return repeats, extra + closest_sum(lengths, docs - extra, min(left, EXACT))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """How much of each document a mixture of all sources takes: (doc_id, size, source_size, target, taken).

    Sizes are words: runs without ASCII white space. Sources take `weights` in
    the order of their names, over and over, a null source last; together they
    share the sum of all sizes (see `share_out`). `taken` is a multiple of the
    document's size, at most `most` times, and adds up to about the source's target.

    Null texts have size 0 and nothing of them is taken. Rows that repeat an id
    are documents of their own. The same rows and seed give the same mixture.
    Other columns are ignored.
    """
    sized = saved(sizes(docs), "sizes").withColumn("draw", F.xxhash64("doc_id", F.lit(seed))).withColumn("slot", F.pmod("draw", F.lit(SLOTS)))
    counted = saved(sized.groupBy(*KEY, "size", "slot").agg(F.count("*").alias("docs")), "size-counts")
    totals = counted.groupBy(*KEY).agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = saved(share_out(totals, weights, most), "targets")

    def fit(source: pa.Table) -> pa.Table:
        repeats, extra = fit_source(source["size"].to_numpy(), source["docs"].to_numpy(), source["target"][0].as_py(), most)
        plan = source.select([*KEY, "size", "source_size", "target"])
        return plan.append_column("repeats", pa.array(np.full(len(extra), repeats))).append_column("extra", pa.array(extra))

    plan = counted.groupBy(*KEY, "size").agg(F.sum("docs").alias("docs")).join(targets, KEY).groupBy(*KEY).applyInArrow(
        fit, "missing boolean, name string, size long, source_size long, target double, repeats long, extra long"
    )
    # The extra documents of a size are those with the smallest draws, slot by slot.
    before = F.coalesce(F.sum("docs").over(Window.partitionBy(*KEY, "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    dealt = counted.withColumn("before", before).join(plan, [*KEY, "size"]).withColumn("wanted", F.col("extra") - F.col("before")).drop("docs", "before", "extra")
    drawn = Window.partitionBy(*KEY, "size", "slot").orderBy("draw", "doc_id")
    return sized.withColumn("turn", F.row_number().over(drawn)).join(dealt, [*KEY, "size", "slot"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * (F.col("repeats") + (F.col("turn") <= F.col("wanted")).cast("long"))).alias("taken")
    )
