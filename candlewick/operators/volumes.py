"""Volume-weighted indicators: traded volume, average traded price and weighted averages of the close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import is_finite, ms_to_date, safe_div
from candlewick.operators.candles import usable_candles
from candlewick.operators.indicators import rolling


def current_volumes(volumes: DataFrame) -> DataFrame:
    """(coin, timestamp_ms, volume) by the greatest revision; NULL when that one is no finite number from 0 up."""
    latest = volumes.groupBy("coin", "timestamp_ms").agg(F.max_by("volume", "revision").alias("volume"))
    return latest.withColumn("volume", F.when(is_finite("volume") & (F.col("volume") >= 0), F.col("volume")))


def volume_bars(candles: DataFrame, volumes: DataFrame) -> DataFrame:
    """(coin, date, close, volume, vwap) per daily bar.

    Candles and volumes meet on coin and time, so a coin with many candles is
    spread over all tasks; days are pre-aggregated before they are shuffled.
    """
    traded = usable_candles(candles).select("coin", "timestamp_ms", "close").join(current_volumes(volumes), ["coin", "timestamp_ms"], "left")
    priced = F.col("close").isNotNull() & F.col("volume").isNotNull()
    days = traded.groupBy("coin", ms_to_date("timestamp_ms").alias("date")).agg(
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("timestamp_ms"))).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum(F.when(priced, F.col("close") * F.col("volume"))).alias("worth"), F.sum(F.when(priced, F.col("volume"))).alias("weight"),
    )
    return days.select("coin", "date", "close", "volume", safe_div("worth", "weight").alias("vwap"))


def weighted_average(n: int) -> Column:
    """Mean of the close over n bars weighted by volume; NULL unless all n bars have both."""
    return safe_div(rolling(F.sum, "_cw_worth", n), rolling(F.sum, "_cw_weight", n)).alias(f"vwma_{n}d")


def volume_indicators(candles: DataFrame, volumes: DataFrame, ns: tuple[int, ...] = (5, 10)) -> DataFrame:
    """coin, date, volume, vwap and vwma_{n}d per daily bar."""
    worth = F.col("close") * F.col("volume")
    staged = volume_bars(candles, volumes).withColumn("_cw_worth", worth).withColumn("_cw_weight", F.when(worth.isNotNull(), F.col("volume")))
    return staged.select("coin", "date", "volume", "vwap", *map(weighted_average, ns))
