"""Indicators against hand-sized cases and against plain pandas recomputations."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from candlewick.operators import indicators as I
from candlewick.operators import labels as L

D0 = dt.date(2024, 1, 1)


def series(spark, values, name, coin="c"):
    rows = [(coin, D0 + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"coin string, date date, {name} double")


def column(df, name):
    return [r[0] for r in df.orderBy("coin", "date").select(name).collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v is not None and math.isclose(v, e, rel_tol=tol, abs_tol=tol), (values, expected)


def test_rolling_return_std_needs_full_window(spark):
    df = series(spark, [1, 2, 4, None, 8, 9, 13], "return_pct")
    approx(column(I.rolling_return_std(df), "ret_std_3d"), [None, None, 1.527525, None, None, None, 2.645751])


def test_rsi_extremes(spark):
    rising = series(spark, range(1, 15), "close")
    falling = series(spark, range(14, 0, -1), "close")
    flat = series(spark, [5] * 14, "close")
    assert column(I.rsi(rising), "rsi_14d")[-1] == 100.0
    assert column(I.rsi(falling), "rsi_14d")[-1] == 0.0
    assert column(I.rsi(flat), "rsi_14d")[-1] is None
    assert column(I.rsi(rising), "rsi_14d")[:13] == [None] * 13


def test_bollinger_on_equal_closes(spark):
    out = I.bollinger(series(spark, [3] * 20, "close")).orderBy("date").collect()[-1]
    assert out["bb_width"] == 0.0 and out["bb_pos"] is None


def test_momentum_carries_closes_forward(spark):
    approx(column(I.momentum(series(spark, [1, None, 3], "close"), (1,)), "mom_1d"), [None, 0.0, 200.0])


def test_ema_examples(spark):
    approx(column(I.ema(series(spark, [10, 11, 13, 12], "close"), "close", {"e": 3}), "e"),
           [10, 10.5, 11.75, 11.875])
    approx(column(I.ema(series(spark, [1, None, 3], "close"), "close", {"e": 9}), "e"), [1, 1, 1.476190])
    approx(column(I.ema(series(spark, [None, None, 4, 6], "close"), "close", {"e": 3}), "e"), [None, None, 4, 5])


def test_ewm_volatility_example(spark):
    df = series(spark, [None, 1, 2, 4], "log_return")
    approx(column(I.ewm_volatility(df, (3,), periods=1.0), "ewm_vol_3d"), [None, None, 0.707107, 1.581139])


def _pandas_ema(x: pd.Series, span: float) -> pd.Series:
    return x.ewm(span=span, adjust=False, ignore_na=False).mean()


def _random_walk(n, null_share, seed):
    rng = random.Random(seed)
    price, out = 100.0, []
    for _ in range(n):
        price *= math.exp(rng.gauss(0, 0.05))
        out.append(None if rng.random() < null_share else price)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_exponential_indicators_match_pandas_over_long_gappy_series(spark, seed):
    """Long series with NULL runs cross several decay blocks; results must match pandas."""
    closes = _random_walk(1500, 0.15, seed)
    closes[40:75] = [None] * 35
    df = series(spark, closes, "close")
    got = I.macd(df).orderBy("date").toPandas()
    x = pd.Series([np.nan if v is None else v for v in closes])
    e12, e26 = _pandas_ema(x, 12), _pandas_ema(x, 26)
    line = e12 - e26
    signal = line.ewm(span=9, adjust=False, ignore_na=False).mean()
    np.testing.assert_allclose(got["macd"].astype(float), line, rtol=1e-8, atol=1e-9)
    np.testing.assert_allclose(got["macd_signal"].astype(float), signal, rtol=1e-8, atol=1e-9)

    logret = np.log(x / x.shift(1))
    lr = series(spark, [None if pd.isna(v) else float(v) for v in logret], "log_return")
    ewm = I.ewm_volatility(lr).orderBy("date").toPandas()
    for s in (5, 10, 30):
        want = np.sqrt(logret.ewm(span=s, adjust=True, ignore_na=False, min_periods=2).var(bias=False).clip(lower=0) * 365)
        np.testing.assert_allclose(ewm[f"ewm_vol_{s}d"].astype(float), want, rtol=1e-7, atol=1e-10)


def test_finite_windows_match_pandas(spark):
    closes = _random_walk(300, 0.05, 7)
    df = series(spark, closes, "close")
    df = df.withColumns({"open": df["close"], "high": df["close"] * 1.01, "low": df["close"] * 0.99})
    got = I.add_indicators(df.select("coin", "date", "open", "high", "low", "close")).orderBy("date").toPandas()
    x = pd.Series([np.nan if v is None else v for v in closes])
    np.testing.assert_allclose(got["ma_5d"].astype(float), x.rolling(5).mean(), rtol=1e-9)
    np.testing.assert_allclose(got["ma_10d"].astype(float), x.rolling(10).mean(), rtol=1e-9)
    lr = np.log(x / x.shift(1))
    np.testing.assert_allclose(got["realized_vol_5d"].astype(float), lr.rolling(5).std() * math.sqrt(365), rtol=1e-8)
    np.testing.assert_allclose(got["vol_of_vol_10d"].astype(float),
                               (lr.rolling(5).std() * math.sqrt(365)).rolling(10).std(), rtol=1e-7)
    fc = x.ffill()
    np.testing.assert_allclose(got["mom_5d"].astype(float), (fc / fc.shift(5) - 1) * 100, rtol=1e-9)


def test_series_do_not_affect_each_other(spark):
    a = _random_walk(60, 0.1, 3)
    b = _random_walk(80, 0.1, 4)
    one = series(spark, a, "close", "a")
    both = one.unionByName(series(spark, b, "close", "b"))

    def ind(df):
        df = df.withColumns({"open": df["close"], "high": df["close"], "low": df["close"]})
        return I.add_indicators(df.select("coin", "date", "open", "high", "low", "close"))

    alone = ind(one).orderBy("date").toPandas()
    mixed = ind(both).filter("coin = 'a'").orderBy("date").toPandas()
    pd.testing.assert_frame_equal(alone.drop(columns=["next_volatility"]), mixed.drop(columns=["next_volatility"]))


def test_deciles_examples(spark):
    assert column(L.volatility_deciles(series(spark, range(1, 12), "next_volatility")), "volatility_rank") == \
        [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]
    tied = series(spark, [0] * 6 + [1, 2, 3, 4, 5], "next_volatility")
    assert column(L.volatility_deciles(tied), "volatility_rank") == [0] * 7 + [1, 2, 3, 4]
    flat = L.volatility_target(L.volatility_deciles(series(spark, [2] * 6 + [None], "next_volatility")))
    assert column(flat, "volatility_rank") == [None] * 7
    assert column(flat, "target") == [0] * 7


def test_targets_mark_top_two_deciles(spark):
    out = L.volatility_target(L.volatility_deciles(series(spark, list(range(1, 12)) + [None], "next_volatility")))
    assert column(out, "target") == [0] * 9 + [1, 1, 0]


def test_approx_deciles_agree_on_short_series(spark):
    rng = random.Random(5)
    df = series(spark, [rng.random() for _ in range(200)], "next_volatility")
    exact = column(L.volatility_deciles(df), "volatility_rank")
    approx_ = column(L.approx_volatility_deciles(df), "volatility_rank")
    assert sum(1 for a, b in zip(exact, approx_) if abs(a - b) > 1) == 0
