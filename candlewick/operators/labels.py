"""Next-day volatility labels: per-coin decile buckets and the binary target.

Decile edges come from each coin's sorted, known ``next_volatility`` values.
Edge k sits at position k(n - 1)/10, whose whole and fractional parts are
taken from integers so that float noise cannot keep or drop a duplicate edge.
Equal edges count once, which renumbers the buckets: a series with nine or
fewer distinct edges never reaches the top buckets.

The plan is two window stages on the coin partitioning the indicators already
have: one sorted by value gives each value its position, and one unordered
stage picks the 22 values that the 11 edges interpolate between.  No join and
no collection of a coin's values into one row is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_EDGES = 11


def decile_edges(df: DataFrame, value: str = "next_volatility", key: str = "coin",
                 quantiles: int = 10) -> DataFrame:
    """Adds ``_cw_edges``: the distinct interpolated quantile edges of ``value`` per ``key``."""
    by_value = Window.partitionBy(key).orderBy(F.col(value).asc_nulls_last())
    whole = Window.partitionBy(key)
    ranked = df.select(
        "*",
        (F.row_number().over(by_value) - 1).alias("_cw_pos"),
        F.count(value).over(whole).alias("_cw_n"),
    )
    # Edge expressions as SQL text (one call each); whole and fractional parts come from integers.
    picks = []
    for k in range(quantiles + 1):
        scaled = f"((_cw_n - 1) * {k})"
        lo = f"({scaled} div {quantiles})"
        frac = f"(({scaled} % {quantiles}) / {float(quantiles)!r}D)"
        a = f"max(CASE WHEN _cw_pos = {lo} THEN {value} END) OVER (PARTITION BY {key})"
        b = f"max(CASE WHEN _cw_pos = {lo} + 1 THEN {value} END) OVER (PARTITION BY {key})"
        # Linear interpolation written like NumPy's, exact at both ends.
        picks.append(
            f"CASE WHEN {frac} = 0 THEN {a} WHEN {frac} >= 0.5D THEN {b} - ({b} - {a}) * (1.0D - {frac}) "
            f"ELSE {a} + ({b} - {a}) * {frac} END"
        )
    edges = F.expr(f"CASE WHEN _cw_n > 0 THEN array_distinct(array({', '.join(picks)})) END")
    return ranked.withColumn("_cw_edges", edges).drop("_cw_pos", "_cw_n")


def bucket_of(x: Column, edges: Column) -> Column:
    """max(number of edges below x, minus 1, 0); NULL for NULL x or a single distinct edge."""
    below = F.size(F.filter(edges, lambda e: e < x))
    return F.when(x.isNotNull() & (F.size(edges) > 1), F.greatest(below - 1, F.lit(0))).cast("int")


def volatility_deciles(df: DataFrame, value: str = "next_volatility") -> DataFrame:
    """Per-coin decile bucket of the next bar's range volatility, as ``volatility_rank``."""
    out = decile_edges(df, value)
    return out.withColumn("volatility_rank", bucket_of(F.col(value), F.col("_cw_edges"))).drop("_cw_edges")


def volatility_target(df: DataFrame, min_bucket: int = 8) -> DataFrame:
    """target = 1 when volatility_rank >= min_bucket, else 0 (also for a NULL rank)."""
    return df.withColumn(
        "target", F.when(F.col("volatility_rank") >= min_bucket, 1).otherwise(0).cast("int")
    )


def approx_decile_edges(df: DataFrame, value: str = "next_volatility", key: str = "coin",
                        accuracy: int = 10_000) -> DataFrame:
    """Per-key approximate edges: each edge is a stored value within about n/accuracy ranks.

    ``percentile_approx`` keeps a bounded sketch per key instead of every value,
    so it suits very long series.  Returns one row per key with ``_cw_edges``.
    """
    probs = F.array(*[F.lit(k / 10.0) for k in range(N_EDGES)])
    return df.groupBy(key).agg(
        F.array_distinct(F.percentile_approx(value, probs, accuracy)).alias("_cw_edges")
    )


def approx_volatility_deciles(df: DataFrame, value: str = "next_volatility",
                              accuracy: int = 10_000) -> DataFrame:
    """Decile buckets from approximate edges; same bucket rule as :func:`volatility_deciles`."""
    edges = approx_decile_edges(df, value, accuracy=accuracy)
    out = df.join(edges, "coin", "left")
    return out.withColumn("volatility_rank", bucket_of(F.col(value), F.col("_cw_edges"))).drop("_cw_edges")
