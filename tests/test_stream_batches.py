"""The late rule must not depend on how the feed is cut into micro-batches, nor on restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from candlewick.schema import CANDLE_SCHEMA
from candlewick.streaming import stream

HOUR = 3_600_000
START = 1_760_000_000_000


def candle(hours: float, arrived: int, batch: int) -> tuple:
    price = 100.0 + hours
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=arrived)
    return "coin", int(START + hours * HOUR), price, price + 1, price - 1, price, 0, batch, at


# Made-up deliveries: two share an arrival time though their candles lie 80 hours apart, and some come too late.
FILES = [
    [candle(0, 0, 0), candle(100, 1, 1)],
    [candle(20, 1, 2), candle(53, 2, 3), candle(51, 2, 4)],
    [candle(52, 3, 5), candle(180, 3, 6)],
    [candle(100.5, 3, 7), candle(131, 4, 8), candle(133, 4, 9)],
]


def run(spark, folder: str, state: str, files: int) -> None:
    feed = spark.readStream.schema(CANDLE_SCHEMA).option("maxFilesPerTrigger", files).parquet(folder)
    stream.daily_bars_stream(feed, f"{state}/state", f"{state}/checkpoint").awaitTermination()


def land(spark, folder: str, numbers: list[int]) -> None:
    for k in numbers:
        path = os.path.join(folder, f"{k}.parquet")
        spark.createDataFrame(FILES[k], CANDLE_SCHEMA).toPandas().to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


@pytest.mark.parametrize(("files", "first"), [(10, 4), (2, 4), (1, 4), (1, 2), (10, 1)])
def test_batches_and_restarts_change_nothing(spark, tmp_path, files, first):
    folder, state = str(tmp_path / "feed"), str(tmp_path / "work")
    os.makedirs(folder)
    for numbers in (list(range(first)), list(range(first, len(FILES)))):
        if numbers:
            land(spark, folder, numbers)
            run(spark, folder, state, files)
    # Late are 51 (after 100) and 131 (after 180), but not 52; 20 arrived together with 100.
    kept = [0, 100, 20, 53, 52, 180, 100.5, 133]
    days = {}
    for hours in kept:
        day = (START + int(hours * HOUR)) // 86_400_000
        days[day] = days.get(day, 0) + 1
    found = {(r["date"] - dt.date(1970, 1, 1)).days: r["candles"] for r in stream.read_bars(spark, f"{state}/state").collect()}
    assert found == days
    assert sum(r["too_late"] for r in stream.dropped_rows(spark, f"{state}/state").collect()) == 2
