"""Stored scores against outcomes, training means and calibration curves; the candle archive and the CSV export."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from candlewick.operators import calibration, drift, indicators, reports
from candlewick.plans import candle_jobs, snapshot_jobs
from candlewick.schema import FEATURE_TABLE_SCHEMA, FEATURES

DAY = dt.date(2026, 1, 1)


def test_calibration_pools_and_interpolates(spark):
    preds = spark.createDataFrame([(1, p, t) for p, t in ((0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1))],
                                  "run_id long, probability double, target int")
    asked = {0.05: 0.0, 0.1: 0.0, 0.15: 0.25, 0.2: 0.5, 0.25: 0.5, 0.35: 0.75, 0.4: 1.0, 0.9: 1.0}
    scores = spark.createDataFrame([(1, p) for p in asked] + [(2, 0.5)], "model_run long, probability double")
    got = {(r.model_run, r.probability): r.calibrated
           for r in calibration.calibrate(scores, calibration.calibration_curves(preds)).collect()}
    assert got.pop((2, 0.5)) is None
    assert {p: pytest.approx(v) for (_, p), v in got.items()} == asked


def test_calibration_in_slices_equals_least_squares(spark):
    draw = random.Random(4)
    rows = [(7, round(draw.random(), 2), int(draw.random() < 0.3)) for _ in range(600)]
    curve = calibration.calibration_curves(spark.createDataFrame(rows, "run_id long, probability double, target int")).first().curve
    points = sorted({p for _, p, _ in rows})
    counts = [[t for _, q, t in rows if q == p] for p in points]

    def mean(a, b):
        flat = [t for c in counts[a:b + 1] for t in c]
        return sum(flat) / len(flat)

    for i, p in enumerate(points):
        fitted = max(min(mean(a, b) for b in range(i, len(points))) for a in range(i + 1))
        assert next(s.value for s in curve if s.low <= p <= s.high) == pytest.approx(fitted)


def test_outcomes_per_scoring_day(spark):
    scored = spark.createDataFrame(
        [(DAY, "a", 0.9, 1), (DAY, "b", 0.6, 0), (DAY, "c", 0.2, 1), (DAY, "d", 0.1, None), (DAY + dt.timedelta(1), "a", 0.7, None)],
        "run_date date, coin string, probability double, outcome int")
    first, second = reports.prediction_outcomes(scored).orderBy("run_date").collect()
    assert tuple(first)[1:4] == (4, 3, 2) and first.most_volatile_coin == "a" and first.hit is True
    assert (first.accuracy, first.precision, first.recall, first.roc_auc) == (pytest.approx(1 / 3), 0.5, 0.5, 0.5)
    assert tuple(second)[1:] == (1, 0, 0, None, None, None, None, None, "a", None)


def feature_rows(spark, rows):
    """Feature rows with every feature null but those given."""
    return spark.createDataFrame(
        [(coin, day, *[values.get(f) for f in FEATURES], 0) for coin, day, values in rows], FEATURE_TABLE_SCHEMA)


def test_drift_uses_the_newest_earlier_features(spark):
    table = feature_rows(spark, [("a", DAY, {"rsi_14d": 50.0}), ("a", DAY + dt.timedelta(2), {"rsi_14d": 80.0}),
                                 ("a", DAY + dt.timedelta(9), {"rsi_14d": 0.0})])
    scores = spark.createDataFrame([(DAY, "a", 1, DAY + dt.timedelta(3)), (DAY, "b", 1, DAY), (DAY, "c", 2, DAY)],
                                   "run_date date, coin string, model_run long, bar_date date")
    stats = spark.createDataFrame([(1, "rsi_14d", 4, 50.0, 10.0), (1, "ma_5d", 2, 6.0, 2.0), (1, "gone", 9, 0.0, 1.0), (1, "mom_5d", 5, 1.0, 0.0)],
                                  "run_id long, feature string, feature_pos int, mean double, std double")
    got = {r.coin: r for r in drift.feature_drift(drift.latest_features(scores, table), stats).collect()}
    a, b, c = got["a"], got["b"], got["c"]
    assert a.feature_date == DAY + dt.timedelta(2)
    assert (a.mean_abs_z, a.max_abs_z, a.worst_feature, a.model_drift, a.stale) == (2.0, 3.0, "ma_5d", 2.0, True)
    assert (b.feature_date, b.mean_abs_z, b.worst_feature, b.model_drift, b.stale) == (None, None, None, 2.0, True)
    assert (c.mean_abs_z, c.model_drift, c.stale) == (None, None, None)


def test_archive_does_not_depend_on_order(spark, scratch):
    def download(day, *candles):
        body = json.dumps([list(c) for c in candles])
        return (f"coin_x_{day}.json", body, len(body), dt.datetime(2026, 6, 30))

    schema = "file_name string, body string, size_bytes long, landed_at timestamp"
    old = spark.createDataFrame([download("2026-06-01", (1000, 1, 1, 1, 1), (4 * 10**9, 2, 2, 2, 2))], schema)
    new = spark.createDataFrame([download("2026-06-02", (4 * 10**9, 3, 3, 3, 3), (4 * 10**9, None, 4, 4, 4)),
                                 ("coin_y_2026-06-02.json", "", 0, dt.datetime(2026, 6, 30))], schema)
    results = []
    for name, order in (("a", (old, new)), ("b", (new, old, new))):
        for files in order:
            snapshot_jobs.add_to_archive(files, f"{scratch}/{name}")
        rows = snapshot_jobs.read_archive(spark, f"{scratch}/{name}").orderBy("timestamp_ms").collect()
        results.append([(r.coin, r.timestamp_ms, r.open, r.close, str(r.snapshot_date)) for r in rows])
    assert results[0] == results[1] == [("coin_x", 1000, 1.0, 1.0, "2026-06-01"), ("coin_x", 4 * 10**9, None, 4.0, "2026-06-02")]


def test_csv_export_keeps_every_value(spark, scratch):
    coins = ["", " a ", 'q"uo"te', "back\\slash", "com,ma", "line\nbreak", "cr\rlf\r\nend", "é", "\\", '"', "#x", "NULL", None]
    values = [0.1, 1 / 3, 5e-324, 1.7976931348623157e308, -0.0, math.inf, math.nan, None]
    table = feature_rows(spark, [(c, DAY, {"ma_5d": values[i % len(values)]}) for i, c in enumerate(coins)])
    candle_jobs.export_features(table.limit(1), scratch)
    candle_jobs.export_features(table, scratch)
    back = candle_jobs.read_exported_features(spark, scratch)
    assert back.schema.simpleString() == table.schema.simpleString()
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


@pytest.mark.parametrize("gap", [0, 5, 95, 300])
def test_weighted_deviation_after_a_gap(spark, gap):
    returns = [0.1] + [None] * gap + [0.3, None]
    rows = [("a", DAY + dt.timedelta(i), x) for i, x in enumerate(returns)]
    df = spark.createDataFrame(rows, "coin string, date date, log_return double")
    got = [r.ewm_vol_5d for r in indicators.ewm_volatility(df, periods=1.0).orderBy("date").collect()]
    assert got[:-2] == [None] * (gap + 1)
    assert got[-2:] == [pytest.approx(0.2 / math.sqrt(2))] * 2
