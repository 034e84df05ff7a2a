"""Exact order statistics without sending a whole column through one task.

The k-th smallest value of each column is found by narrowing an interval:
each round counts the values of the current interval in equal-width buckets
(a partial-aggregated ``groupBy``; only the bucket counts, at most
``buckets`` per column, reach the driver) and keeps the bucket that holds
rank k.  Once an interval holds at most ``slice_rows`` values, or a single
distinct value, the rank is read exactly from a window over that slice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class _Target:
    feature: str
    rank: int          # 0-based rank among the column's values
    lo: float
    hi: float
    below: int         # values of the column strictly below lo
    count: int         # values inside [lo, hi]
    value: float | None = None


def _tag(values: DataFrame, intervals: list[tuple[str, float, float]], buckets: int | None = None) -> DataFrame:
    """(i, value) for every value inside interval i = (column, lo, hi); one scan, a value may fall in several intervals.

    With ``buckets``, also b: which of so many equal parts of its interval holds the value.
    """
    hits, inside = [], F.lit(False)
    for i, (name, lo, hi) in enumerate(intervals):
        value = F.col(name)
        fields = [F.lit(i).alias("i"), value.alias("value")]
        if buckets:
            part = F.floor((value - lo) / F.lit((hi - lo) / buckets))
            fields.append(F.least(F.greatest(part, F.lit(0)), F.lit(buckets - 1)).cast("int").alias("b"))
        hits.append(F.when(value.between(lo, hi), F.struct(*fields)))
        inside = inside | value.between(lo, hi)
    return values.filter(inside).select(F.explode(F.array(*hits)).alias("hit")).filter("hit IS NOT NULL").select("hit.*")


def kth_values(values: DataFrame, ranks: dict[str, list[int]], stats: dict[str, tuple[float, float, int]],
               buckets: int = 1024, slice_rows: int = 10_000, max_rounds: int = 12) -> dict[tuple[str, int], float]:
    """The value at each requested 0-based rank per column of ``values``; NULLs have no rank.

    ``stats`` holds each column's (min, max, count of known values).
    """
    targets = [_Target(f, k, stats[f][0], stats[f][1], 0, stats[f][2])
               for f, ks in ranks.items() if f in stats for k in ks]
    for _ in range(max_rounds):
        active = [t for t in targets if t.value is None and t.count > slice_rows and t.lo < t.hi]
        if not active:
            break
        # The two middle ranks of a column mostly share an interval, which is then counted once.
        intervals = sorted({(t.feature, t.lo, t.hi) for t in active})
        counts = _tag(values, intervals, buckets).groupBy("i", "b").agg(
            F.count(F.lit(1)).alias("c"), F.min("value").alias("mn"), F.max("value").alias("mx")).collect()
        parts: dict[tuple[str, float, float], list] = {}
        for r in sorted(counts, key=lambda r: r["b"]):
            parts.setdefault(intervals[r["i"]], []).append(r)
        for t in active:
            seen = t.below
            for r in parts.get((t.feature, t.lo, t.hi), []):
                if seen + r["c"] > t.rank:
                    t.lo, t.hi, t.below, t.count = r["mn"], r["mx"], seen, r["c"]
                    break
                seen += r["c"]
    for t in targets:
        if t.lo == t.hi:
            t.value = t.lo
    open_ = [t for t in targets if t.value is None]
    if open_:
        # Every remaining interval holds at most slice_rows values: rank them all in one job.
        intervals = sorted({(t.feature, t.lo, t.hi) for t in open_})
        index = {iv: i for i, iv in enumerate(intervals)}
        ranked = _tag(values, intervals).withColumn("_r", F.row_number().over(Window.partitionBy("i").orderBy("value")) - 1)
        wanted = {}
        for t in open_:
            wanted.setdefault(index[(t.feature, t.lo, t.hi)], set()).add(t.rank - t.below)
        cond = None
        for i, rs in wanted.items():
            c = (F.col("i") == i) & F.col("_r").isin(sorted(rs))
            cond = c if cond is None else cond | c
        hits = {(r["i"], r["_r"]): r["value"] for r in ranked.filter(cond).select("i", "_r", "value").collect()}
        for t in open_:
            t.value = hits[(index[(t.feature, t.lo, t.hi)], t.rank - t.below)]
    return {(t.feature, t.rank): t.value for t in targets}


def exact_medians(df: DataFrame, cols: list[str], **kw) -> DataFrame:
    """feature, exact median (mean of the two middle values for an even count) and NULL count per column."""
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    if not df.is_cached:
        values = values.persist(StorageLevel.MEMORY_AND_DISK)
    summary = values.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.struct(F.min(c).alias("lo"), F.max(c).alias("hi"), F.count(c).alias("n")).alias(c) for c in cols]).first()
    stats = {c: tuple(summary[c]) for c in cols if summary[c]["n"] > 0}
    ranks = {c: sorted({(n - 1) // 2, n // 2}) for c, (_, _, n) in stats.items()}
    found = kth_values(values, ranks, stats, **kw)
    rows = []
    for c in cols:
        n = summary[c]["n"]
        median = (found[(c, (n - 1) // 2)] + found[(c, n // 2)]) / 2.0 if n > 0 else None
        rows.append((c, median, summary["_rows"] - n))
    if not df.is_cached:
        values.unpersist()
    return df.sparkSession.createDataFrame(rows, "feature string, median double, filled_rows bigint")
