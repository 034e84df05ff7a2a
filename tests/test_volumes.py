"""Volume-weighted indicators on made-up candles and against pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from candlewick.operators.candles import usable_candles
from candlewick.operators.volumes import volume_indicators
from candlewick.schema import CANDLE_SCHEMA, CANDLE_VOLUME_SCHEMA
from candlewick.sources import tables
from tests.compare import assert_same_rows, rows_of_spark

DAY = 86_400_000
START = 20_000 * DAY


def test_weights_revisions_and_unknown_volumes(spark):
    # Made-up feed: closes 10 and 20 with volumes 1 and 3, then days whose volumes are unknown, zero or withdrawn.
    arrived = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    closes = [(0, 10.0), (1, 20.0), (DAY, 5.0), (2 * DAY, 6.0), (3 * DAY, None), (4 * DAY, 8.0)]
    candles = spark.createDataFrame([("c", START + t, c, c, c, c, 0, 0, arrived) for t, c in closes], CANDLE_SCHEMA)
    volumes = [(0, 0, 9.0), (0, 1, 1.0), (0, 1, 1.0), (1, 0, 3.0), (2, 0, 50.0), (DAY, 0, 4.0), (DAY, 1, -1.0), (2 * DAY, 0, 0.0), (3 * DAY, 0, 2.0), (4 * DAY, 0, float("nan"))]
    found = volume_indicators(candles, spark.createDataFrame([("c", START + t, r, v) for t, r, v in volumes], CANDLE_VOLUME_SCHEMA), (1, 2))
    got = [tuple(r)[2:] for r in found.orderBy("date").collect()]
    assert got == [(4.0, 17.5, 20.0, None), (None, None, None, None), (0.0, None, None, None), (2.0, None, None, None), (None, None, None, None)]


def test_equals_pandas(spark, sf001):
    feed, volumes = tables.candles(spark, sf001), tables.candle_volumes(spark, sf001)
    latest = volumes.toPandas().sort_values("revision").drop_duplicates(["coin", "timestamp_ms"], keep="last").drop(columns="revision")
    latest["volume"] = latest["volume"].where(np.isfinite(latest["volume"]) & (latest["volume"] >= 0))
    rows = usable_candles(feed).select("coin", "timestamp_ms", "close").toPandas().merge(latest, how="left", on=["coin", "timestamp_ms"]).sort_values("timestamp_ms")
    rows["date"] = pd.to_datetime(rows["timestamp_ms"] // DAY, unit="D").dt.date
    rows["worth"] = rows["close"] * rows["volume"]
    rows["weight"] = rows["volume"].where(rows["worth"].notna())
    groups = rows.groupby(["coin", "date"])
    bars = groups["close"].last().to_frame()
    for column in ("volume", "worth", "weight"):
        bars[column] = groups[column].sum(min_count=1)
    bars["vwap"] = bars["worth"] / bars["weight"].replace(0, np.nan)
    bars["worth"] = bars["close"] * bars["volume"]
    for n in (5, 10):
        sums = [bars.groupby("coin")[c].transform(lambda s, n=n: s.rolling(n).apply(np.sum, raw=True)) for c in ("worth", "volume")]
        bars[f"vwma_{n}d"] = (sums[0] / sums[1].replace(0, np.nan)).where(sums[0].notna())
    want = bars.reset_index()[["coin", "date", "volume", "vwap", "vwma_5d", "vwma_10d"]].astype(object)
    assert_same_rows(rows_of_spark(volume_indicators(feed, volumes)), [tuple(None if pd.isna(v) else v for v in r) for r in want.itertuples(index=False)], "volumes")
