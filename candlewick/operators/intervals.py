"""Open-high-low-close bars of any length, several lengths in one pass.

Candles are reduced once, to the longest spans that fit into every interval asked
for.  Such a partial bar keeps the times of its open and close, so bars of all
intervals are merged from it, and the candles themselves are shuffled only once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import MS_PER_DAY, ms_to_timestamp
from candlewick.operators.candles import usable_candles

UNIT_MS = {"m": 60_000, "h": 3_600_000, "d": MS_PER_DAY, "w": 7 * MS_PER_DAY}
#: Monday 1970-01-05, on which a span of every interval starts.
FIRST_MONDAY_MS = 4 * MS_PER_DAY


def interval_ms(name: str) -> int:
    """Length of an interval such as ``15m``, ``1h``, ``1d`` or ``2w``; any other name is an error."""
    found = re.fullmatch(r"([0-9]+)([mhdw])", name, re.ASCII)
    if not found or not int(found[1]):
        raise ValueError(f"not an interval: {name!r}; use a whole number above 0 and m, h, d or w")
    return int(found[1]) * UNIT_MS[found[2]]


def span_start(time: str, length: int):
    """Start of the span that holds a time, both in epoch milliseconds."""
    return F.expr(f"{time} - pmod({time} - {FIRST_MONDAY_MS}L, {length}L)")


def resample(candles: DataFrame, every: Sequence[str] = ("1h", "1d", "1w")) -> DataFrame:
    """(coin, interval, bar_start, open, high, low, close, candles) for each interval and span with a candle.

    ``candles`` has one row per coin and timestamp_ms, with NULL for unknown
    prices.  open is the earliest known open of the span and close the latest
    known close; high and low ignore NULLs.
    """
    lengths = {name: interval_ms(name) for name in dict.fromkeys(every)}
    if not lengths:
        raise ValueError("name at least one interval")
    common = math.gcd(*lengths.values())
    time = F.col("timestamp_ms")

    def merged(prices: dict[str, str], count) -> list:
        """Bar columns from partial ones; the time of a price orders it."""
        return [
            F.min_by(prices["open"], prices["open_at"]).alias("open"), F.min("open_at").alias("open_at"),
            F.max("high").alias("high"), F.min("low").alias("low"),
            F.max_by(prices["close"], prices["close_at"]).alias("close"), F.max("close_at").alias("close_at"), count.alias("candles"),
        ]

    names = {name: name for name in ("open", "open_at", "close", "close_at")}
    timed = candles.select(
        "coin", "open", "high", "low", "close", span_start("timestamp_ms", common).alias("start"),
        F.when(F.col("open").isNotNull(), time).alias("open_at"), F.when(F.col("close").isNotNull(), time).alias("close_at"),
    )
    partial = timed.groupBy("coin", "start").agg(*merged(names, F.count(F.lit(1))))
    spans = F.array(*[F.struct(F.lit(name).alias("interval"), span_start("start", length).alias("bar_ms")) for name, length in lengths.items()])
    bars = partial.select("*", F.inline(spans)).groupBy("coin", "interval", "bar_ms").agg(*merged(names, F.sum("candles")))
    return bars.select("coin", "interval", ms_to_timestamp("bar_ms").alias("bar_start"), "open", "high", "low", "close", "candles")


def interval_bars(candles: DataFrame, every: Sequence[str] = ("1h", "1d", "1w")) -> DataFrame:
    """Bars of several lengths from the raw feed: latest delivery per candle, millisecond times only, NaN as NULL."""
    return resample(usable_candles(candles), every)
