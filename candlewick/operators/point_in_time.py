"""Fills and labels without hindsight: what was known on each date, for all dates at once.

A backtest must not see medians or decile edges that later candles shaped.  Both
are therefore taken over a growing past: medians over all coins' rows up to a
date, edges over the coin's own bars up to it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.labels import bucket_of
from candlewick.operators.universe import join_dimension
from candlewick.session import checkpoint_root


def running_edges(value: str, key: str = "coin", order: str = "date", quantiles: int = 10) -> Column:
    """The distinct quantile edges of the known values up to each row, interpolated as in ``decile_edges``.

    A coin has one bar per calendar day, so a row's past is bounded by the span.
    """
    past = f"array_sort(collect_list({value}) OVER (PARTITION BY {key} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"
    edge = f"""transform(sequence(0, {quantiles}), k -> named_struct(
        'a', get(past, (size(past) - 1) * k div {quantiles}), 'b', get(past, (size(past) - 1) * k div {quantiles} + 1),
        'f', ((size(past) - 1) * k % {quantiles}) / {float(quantiles)!r}D))"""
    value_of = "CASE WHEN e.f = 0 THEN e.a WHEN e.f >= 0.5D THEN e.b - (e.b - e.a) * (1.0D - e.f) ELSE e.a + (e.b - e.a) * e.f END"
    # The past is bound to a name once, as the single element of an array.
    return F.expr(f"transform(array({past}), past -> CASE WHEN size(past) > 0 THEN array_distinct(transform({edge}, e -> {value_of})) END)[0]")


def known_target(df: DataFrame, value: str = "next_volatility", min_bucket: int = 8) -> DataFrame:
    """``target`` from edges known once the next bar was complete; NULL while there is no next bar."""
    edged = df.withColumn("_cw_edges", running_edges(value))
    top = F.coalesce(bucket_of(F.col(value), F.col("_cw_edges")) >= min_bucket, F.lit(False))
    return edged.withColumn("target", F.when(F.col(value).isNotNull(), top.cast("int"))).drop("_cw_edges")


def _middle_blocks(counts: pd.DataFrame) -> pd.DataFrame:
    """For one feature, the block and the rank within it of both middle values up to each date."""
    table = counts.pivot_table(index="block", columns="date", values="n", aggfunc="sum", fill_value=0).sort_index().sort_index(axis=1)
    below = table.cumsum(axis=1).cumsum(axis=0).to_numpy()
    picks = []
    for place, date in enumerate(table.columns):
        total = int(below[-1, place])
        for middle, rank in enumerate(((total - 1) // 2, total // 2)):
            at = int(np.searchsorted(below[:, place], rank, "right"))
            picks.append((counts["feature"].iloc[0], int(table.index[at]), date, middle, rank - (int(below[at - 1, place]) if at else 0)))
    return pd.DataFrame(picks, columns=["feature", "block", "date", "middle", "rank"])


def _ranked_values(picks: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
    """The value at each picked rank among a block's values up to the pick's date."""
    values = values.sort_values("value")
    date, count, value = values["date"].to_numpy(), values["n"].to_numpy(), values["value"].to_numpy()
    found = [value[np.searchsorted(np.cumsum(np.where(date <= day, count, 0)), rank, "right")] for day, rank in zip(picks["date"], picks["rank"])]
    return picks[["feature", "date"]].assign(value=found)


def running_medians(rows: DataFrame, cols: list[str], partitions: int | None = None) -> DataFrame:
    """One row per date with a known value: each column's exact median over all rows up to that date.

    Values are counted by date and range-partitioned in order, so each partition
    is a block of neighbouring values.  The counts by block and date tell in which
    block a date's middle lies; only there are values ranked.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    blocks = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    day = F.unix_date("date").alias("date")
    counted = rows.select(day, *cols).unpivot(["date"], cols, "feature", "value").where("value IS NOT NULL").groupBy("feature", "value", "date").agg(F.count(F.lit(1)).alias("n"))
    ordered = counted.repartitionByRange(blocks, "feature", "value").withColumn("block", F.spark_partition_id().cast("long")).checkpoint()
    per_block = ordered.groupBy("feature", "block", "date").agg(F.sum("n").alias("n"))
    picks = per_block.groupBy("feature").applyInPandas(_middle_blocks, "feature string, block long, date int, middle int, rank long")
    middle = picks.groupBy("feature", "block").cogroup(ordered.groupBy("feature", "block")).applyInPandas(_ranked_values, "feature string, date int, value double")
    medians = middle.groupBy("feature", "date").agg((F.sum("value") / 2).alias("median"))
    # A column has no median before its first value, and keeps the last one on dates without any.
    wide = medians.groupBy("date").agg(*[F.max(F.when(F.col("feature") == c, F.col("median"))).alias(c) for c in cols])
    calendar = rows.select(day).distinct().join(wide, "date", "left")
    # One row per date, so bounded by the calendar.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.select(F.date_from_unix_date("date").alias("date"), *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in cols])


def fill_known_medians(rows: DataFrame, cols: list[str], partitions: int | None = None) -> DataFrame:
    """Fill each column's gaps with its median up to the row's date; gaps stay where nothing was known yet."""
    medians = running_medians(rows, cols, partitions).select("date", *[F.col(c).alias(f"_cw_median_{c}") for c in cols])
    joined = join_dimension(rows, medians, "date", "left")
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_cw_median_{c}")).alias(c) if c in cols else F.col(c) for c in rows.columns])
