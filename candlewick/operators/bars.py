"""Daily OHLC bars and their regularity audit.

Candle versions are resolved on ``(coin, timestamp_ms)`` first (see
:mod:`candlewick.operators.candles`), then reduced per ``(coin, UTC date)``.
All versions of a candle lie in one day of its coin, so both steps follow one
shuffle by coin and day.  A coin with sub-second candles is spread over as many
tasks as it has days.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import ms_to_date, null_if_nan
from candlewick.operators.candles import latest_delivery, millisecond_candles
from candlewick.schema import PRICES

BAR_COLUMNS = ["coin", "date", "open", "high", "low", "close"]


def candle_order(tie_breaker: str | None = None):
    """Order key of candles within a day: the time, then an optional tie-breaker.

    With a tie-breaker the pair is packed exactly into one DECIMAL(38,0) so the
    reduction stays a hash aggregate.
    """
    if tie_breaker is None:
        return F.col("timestamp_ms")
    dec = "decimal(38,0)"
    return F.col("timestamp_ms").cast(dec) * F.lit(Decimal(10**20)).cast(dec) + F.col(tie_breaker).cast(dec)


def resample_daily(candles: DataFrame, tie_breaker: str | None = None) -> DataFrame:
    """One bar per coin and UTC day from candles with clean (NULL, not NaN) prices.

    open is the open of the earliest candle whose open is known, close the close
    of the latest candle whose close is known; high and low ignore NULLs.  The
    order key is nulled together with the price so ``min_by``/``max_by`` skip
    candles without that price, whatever the row order of the input.
    """
    missing = [c for c in ("coin", "timestamp_ms", "open", "high", "low", "close") if c not in candles.columns]
    if missing:
        raise ValueError(f"candles lack required columns: {missing}")
    return reduce_days(candles.withColumn("date", ms_to_date("timestamp_ms")), candle_order(tie_breaker))


def reduce_days(candles: DataFrame, key: Column) -> DataFrame:
    """One bar per coin and date from candles with their ``date``, ordered within it by ``key``."""
    return (
        candles.groupBy("coin", "date")
        .agg(
            F.min_by("open", F.when(F.col("open").isNotNull(), key)).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", F.when(F.col("close").isNotNull(), key)).alias("close"),
        )
        .select(*BAR_COLUMNS)
    )


def daily_bars(candles: DataFrame) -> DataFrame:
    """Bars from the raw feed: latest delivery per candle, millisecond times only, NaN as NULL.

    After version resolution a candle time is unique per coin, so the time alone orders a day.
    """
    dated = millisecond_candles(candles).withColumn("date", ms_to_date("timestamp_ms")).repartition("coin", "date")
    current = latest_delivery(dated, ["coin", "date", "timestamp_ms"])
    return reduce_days(current.select("coin", "date", "timestamp_ms", *[null_if_nan(p).alias(p) for p in PRICES]), candle_order())


def bar_spacing_audit(bars: DataFrame) -> DataFrame:
    """Per coin: bar count, first and last day, missing days and the longest gap in days."""
    w = Window.partitionBy("coin").orderBy("date")
    gaps = bars.select("coin", "date", F.date_diff("date", F.lag("date").over(w)).alias("_gap"))
    return gaps.groupBy("coin").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    ).select(
        "coin", "bars", "first_date", "last_date",
        (F.date_diff("last_date", "first_date") + 1 - F.col("bars")).cast("bigint").alias("missing_days"),
        "longest_gap_days",
    )
