"""Fills and labels without hindsight, against pandas and by their laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from candlewick.operators import bars as B
from candlewick.operators import cleaning, indicators
from candlewick.operators.point_in_time import running_medians
from candlewick.plans import candle_jobs, features
from candlewick.schema import DEFAULT_FILLS, FEATURES, MEDIAN_FILLED
from candlewick.sources import tables
from tests.compare import assert_same_rows, rows_of_spark


def known_bucket(past: np.ndarray, x: float) -> int:
    edges = np.unique(np.quantile(past, np.arange(11) / 10))
    return max(int((edges < x - 1e-12 * abs(x)).sum()) - 1, 0) if len(edges) > 1 else 0


def test_table_equals_pandas_day_by_day(spark, sf001):
    bars = B.daily_bars(tables.candles(spark, sf001)).cache()
    raw = indicators.add_indicators(bars).toPandas().sort_values(["coin", "date"])
    raw["target"] = None
    for _, own in raw.groupby("coin"):
        known = own["next_volatility"].to_numpy(float)
        for k, index in enumerate(own.index):
            if not np.isnan(known[k]):
                raw.loc[index, "target"] = int(known_bucket(known[: k + 1][~np.isnan(known[: k + 1])], known[k]) >= 8)
    warm = raw.dropna(subset=["return_pct", "volatility_1d", "ma_5d"]).copy()
    for column in MEDIAN_FILLED:
        by_day = {day: warm.loc[warm["date"] <= day, column].median() for day in warm.loc[warm[column].isna(), "date"].unique()}
        warm[column] = warm[column].fillna(warm["date"].map(by_day).astype(float))
    warm = warm.fillna({**DEFAULT_FILLS, "ma_10d": warm["ma_5d"]})[["coin", "date", *FEATURES, "target"]].astype(object)
    want = [tuple(None if pd.isna(v) else v for v in row) for row in warm.itertuples(index=False)]
    got = candle_jobs.point_in_time_feature_table(spark, sf001)
    assert_same_rows(rows_of_spark(got), want, "point in time")

    # On the latest date nothing lies ahead, so the values are those of the plain table.
    latest = warm["date"].max()
    last_rows = [table.filter(F.col("date") == F.lit(latest)).drop("target") for table in (got, features.feature_table(bars))]
    assert_same_rows(*map(rows_of_spark, last_rows), "latest date")


def test_later_bars_change_no_earlier_row(spark, sf001):
    bars = B.daily_bars(tables.candles(spark, sf001)).cache()
    day = bars.selectExpr("date_sub(max(date), 150)").first()[0]
    earlier = bars.filter(F.col("date") <= F.lit(day))
    last = earlier.groupBy("coin").agg(F.max("date").alias("date"))
    full = features.point_in_time_table(bars).filter(F.col("date") <= F.lit(day))
    cut = features.point_in_time_table(earlier)
    assert_same_rows(rows_of_spark(cut.drop("target")), rows_of_spark(full.drop("target")), "values")
    targets = [t.join(last, ["coin", "date"], "left_anti").select("coin", "date", "target") for t in (cut, full)]
    assert_same_rows(*map(rows_of_spark, targets), "targets")


def test_running_medians_with_ties_and_gaps(spark):
    # Made-up values: one column starts late, one holds a single value most of the time.
    source = np.random.default_rng(9)
    days = pd.date_range("2026-01-01", periods=30).date
    rows = [(days[k % 30], None if k % 30 < 10 else float(source.integers(0, 50)), 7.0 if k % 3 else float(k)) for k in range(900)]
    frame = pd.DataFrame(rows, columns=["date", "late", "tied"])
    got = running_medians(spark.createDataFrame(rows, "date date, late double, tied double"), ["late", "tied"], 5)
    want = []
    for day in days:
        late, tied = (frame.loc[frame["date"] <= day, c].median() for c in ("late", "tied"))
        want.append((day, None if np.isnan(late) else late, tied))
    assert_same_rows(rows_of_spark(got), want, "medians")
    assert cleaning.fill_with(got, {"late": 1.0}).filter("late is null").count() == 0
