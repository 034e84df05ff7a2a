"""Bars of several lengths against daily bars and a direct computation with pandas."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators import intervals
from candlewick.operators.bars import daily_bars
from candlewick.operators.candles import usable_candles
from candlewick.sources import tables
from tests.compare import assert_same_rows, rows_of_spark

EVERY = ("15m", "1h", "5h", "1d", "1w")


def test_bars_of_every_length(spark, sf001):
    feed = tables.candles(spark, sf001)
    bars = intervals.interval_bars(feed, EVERY).cache()
    daily = bars.filter("interval = '1d'").select("coin", F.to_date("bar_start").alias("date"), "open", "high", "low", "close")
    assert_same_rows(rows_of_spark(daily), rows_of_spark(daily_bars(feed)), "daily")
    sums = bars.groupBy("coin", "interval").agg(F.sum("candles").alias("n")).groupBy("coin").agg(F.count_distinct("n").alias("d"), F.count("*").alias("k"))
    assert {(r["d"], r["k"]) for r in sums.collect()} == {(1, len(EVERY))}

    # The same with pandas, straight from the candles.
    candles = usable_candles(feed).toPandas().sort_values("timestamp_ms")
    monday = pd.Timestamp("1970-01-05").value // 10**6
    for name in ("5h", "1w"):
        length = pd.Timedelta(name.replace("1w", "7D")).value // 10**6
        start = monday + (candles["timestamp_ms"] - monday) // length * length
        groups = candles.groupby(["coin", start])
        want = pd.DataFrame({"open": groups["open"].first(), "high": groups["high"].max(), "low": groups["low"].min(),
                             "close": groups["close"].last(), "candles": groups.size()}).reset_index()
        want = want.astype(object).where(want.notna(), None)
        got = bars.filter(F.col("interval") == name).select("coin", F.unix_millis("bar_start"), "open", "high", "low", "close", "candles")
        assert_same_rows(rows_of_spark(got), [tuple(r) for r in want.itertuples(index=False)], name)


def test_weeks_start_on_monday_whatever_the_session_zone(spark):
    # Made-up candles: a Sunday's last and a Monday's first millisecond, and one before 1970-01-05.
    times = [1_760_313_599_999, 1_760_313_600_000, 1]
    rows = spark.createDataFrame([("c", t, 1.0, 2.0, 0.5, None if t == 1 else 1.5) for t in times], "coin string, timestamp_ms long, open double, high double, low double, close double")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = {r[0]: r[1] for r in intervals.resample(rows, ["1w"]).select(F.unix_millis("bar_start"), "close").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {1_759_708_800_000: 1.5, 1_760_313_600_000: 1.5, -259_200_000: None}


@pytest.mark.parametrize("name", ["0h", "h", "1M", "1.5h", "-1d", " 1h", "1h ", "1s", ""])
def test_other_names_are_errors(name):
    with pytest.raises(ValueError, match="interval"):
        intervals.interval_ms(name)
