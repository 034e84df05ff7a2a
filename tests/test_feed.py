"""Candle feed, daily bars and cleaning on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import math

from candlewick.operators import bars as B
from candlewick.operators import candles as C
from candlewick.operators import cleaning
from candlewick.operators import indicators as I
from candlewick.schema import CANDLE_SCHEMA

T0 = dt.datetime(2024, 1, 1, 0, 15, tzinfo=dt.timezone.utc)
NAN = float("nan")


def feed(spark, rows):
    """rows: (coin, ms, open, high, low, close, seq, batch, minutes after T0)."""
    full = [(c, ms, o, h, l, cl, s, b, T0 + dt.timedelta(minutes=m)) for c, ms, o, h, l, cl, s, b, m in rows]
    return spark.createDataFrame(full, CANDLE_SCHEMA)


SAMPLE = [  # the three candles of a two-day sample file
    ("alpha", 1704067200000, 100.0, 104.0, 95.0, 103.0, 0, 1, 0),
    ("alpha", 1704153599999, 103.0, 110.0, 101.0, 105.0, 1, 1, 0),
    ("alpha", 1704153600000, 105.0, 106.0, 99.0, 100.0, 2, 1, 0),
]


def bars_of(df):
    return [(r.date.isoformat(), r.open, r.high, r.low, r.close) for r in B.daily_bars(df).orderBy("date").collect()]


def test_bars_from_sample_and_its_reverse(spark):
    want = [("2024-01-01", 100.0, 110.0, 95.0, 105.0), ("2024-01-02", 105.0, 106.0, 99.0, 100.0)]
    assert bars_of(feed(spark, SAMPLE)) == want
    assert bars_of(feed(spark, list(reversed(SAMPLE)))) == want


def test_first_known_open_and_nan_prices(spark):
    rows = [list(r) for r in SAMPLE]
    rows[0][2] = None
    rows[2][5] = NAN
    out = bars_of(feed(spark, [tuple(r) for r in rows]))
    assert out[0][1] == 103.0
    assert out[1][4] is None


def test_latest_delivery_wins_and_repeats_collapse(spark):
    rows = SAMPLE + [
        ("alpha", 1704067200000, 100.0, 120.0, 95.0, 119.0, 0, 2, 500),  # later revision
        ("alpha", 1704067200000, 100.0, 90.0, 95.0, 80.0, 0, 0, -50),    # older late delivery
        SAMPLE[1],
    ]
    cur = C.current_candles(feed(spark, rows)).orderBy("timestamp_ms").collect()
    assert len(cur) == 3 and cur[0]["close"] == 119.0 and cur[0]["batch_id"] == 2
    assert C.dedupe_candles(feed(spark, rows)).count() == 5


def test_second_based_rows_are_left_out(spark):
    rows = SAMPLE + [("alpha", 1704067200, 1.0, 1.0, 1.0, 1.0, 9, 1, 0)]
    assert len(bars_of(feed(spark, rows))) == 2


def test_validation_reasons_in_rule_order(spark):
    rows = [
        ("a", 946684799999, 1.0, 2.0, 0.5, 1.0, 0, 1, 0),
        ("a", 1704067200000, None, None, None, None, 0, 1, 0),
        ("a", 1704067260000, NAN, 2.0, 1.0, 1.0, 0, 1, 0),
        ("a", 1704067320000, 0.0, 2.0, 1.0, 1.0, 0, 1, 0),
        ("a", 1704067380000, 1.0, 1.0, 2.0, 1.5, 0, 1, 0),
        ("a", 1704067440000, 1.0, None, 0.5, 1.0, 0, 1, 0),
    ]
    reasons = [r.reason for r in C.validate_candles(feed(spark, rows)).orderBy("timestamp_ms").collect()]
    assert reasons == ["bad_timestamp", "no_price", "nan_price", "nonpositive_price", "high_below_low"]


def test_revisions_report_first_and_last_close(spark):
    rows = SAMPLE + [("alpha", 1704067200000, 100.0, 120.0, 95.0, 119.0, 0, 2, 500), SAMPLE[0]]
    rev = C.candle_revisions(feed(spark, rows)).collect()
    assert len(rev) == 1 and rev[0]["versions"] == 2
    assert (rev[0]["first_close"], rev[0]["last_close"]) == (103.0, 119.0)


def test_single_bar_values(spark):
    bars = spark.createDataFrame([("c", dt.date(2024, 1, 1), 100.0, 110.0, 95.0, 105.0)],
                                 "coin string, date date, open double, high double, low double, close double")
    r = I.parkinson_volatility(I.range_volatility(I.intraday_return(bars))).first()
    assert r["return_pct"] == 5.0 and r["volatility_1d"] == 15.0
    assert math.isclose(r["parkinson_vol"], 1.682085, rel_tol=1e-6)


def test_zero_open_gives_null_not_infinity(spark):
    bars = spark.createDataFrame([("c", dt.date(2024, 1, 1), 0.0, 1.0, 0.0, 1.0)],
                                 "coin string, date date, open double, high double, low double, close double")
    r = I.parkinson_volatility(I.range_volatility(I.intraday_return(bars))).first()
    assert r["return_pct"] is None and r["volatility_1d"] is None and r["parkinson_vol"] is None


def test_median_fill_and_defaults(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "ret_std_3d double")
    med = cleaning.column_medians(df, ["ret_std_3d"]).first()
    assert med["median"] == 2.5 and med["filled_rows"] == 1
    filled = cleaning.impute_medians(df, cleaning.column_medians(df, ["ret_std_3d"]))
    assert sorted(r[0] for r in filled.collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]
    d = spark.createDataFrame([(None, None, 7.0, None, None, None, None, None)],
                              "rsi_14d double, bb_pos double, ma_5d double, ma_10d double, mom_5d double, "
                              "mom_10d double, macd double, macd_signal double")
    d = d.withColumn("macd_diff", d["macd"])
    r = cleaning.impute_defaults(d).first()
    assert (r.rsi_14d, r.bb_pos, r.ma_10d, r.mom_5d, r.macd_diff) == (50.0, 0.5, 7.0, 0.0, 0.0)


def test_warmup_drop_on_short_series(spark):
    for n, kept in [(4, 0), (5, 1)]:
        rows = [("c", dt.date(2024, 1, 1) + dt.timedelta(days=i), 10.0 + i, 11.0 + i, 9.0 + i, 10.5 + i) for i in range(n)]
        bars = spark.createDataFrame(rows, "coin string, date date, open double, high double, low double, close double")
        assert cleaning.drop_warmup(I.add_indicators(bars)).count() == kept


def test_bar_spacing(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 6)]
    bars = spark.createDataFrame([("c", d, None, None, None, None) for d in days],
                                 "coin string, date date, open double, high double, low double, close double")
    r = B.bar_spacing_audit(bars).first()
    assert (r.bars, r.missing_days, r.longest_gap_days) == (3, 3, 4)


def test_distributed_medians_equal_single_task_medians(spark):
    import random
    rng = random.Random(11)
    rows = [(rng.choice([None, rng.random(), float(rng.randint(0, 5))]), rng.gauss(0, 1)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a double, b double")
    from candlewick.operators.selection import exact_medians
    small = {r.feature: (r.median, r.filled_rows) for r in exact_medians(df, ["a", "b"], slice_rows=50).collect()}
    want = {r.feature: (r.median, r.filled_rows) for r in cleaning.single_task_medians(df, ["a", "b"]).collect()}
    assert small == want


def test_medians_of_a_kept_table_keep_no_second_copy(spark, monkeypatch):
    # Made-up values, many enough to need rounds of counting.
    df = spark.range(5000).selectExpr("CASE WHEN id % 7 > 0 THEN sqrt(id) END AS a", "CAST(id % 3 AS DOUBLE) AS b").persist()
    want = {r.feature: (r.median, r.filled_rows) for r in cleaning.single_task_medians(df, ["a", "b"]).collect()}
    kept = []
    monkeypatch.setattr(type(df), "persist", lambda self, *_: kept.append(self) or self)
    from candlewick.operators.selection import exact_medians
    got = {r.feature: (r.median, r.filled_rows) for r in exact_medians(df, ["a", "b"], slice_rows=100).collect()}
    df.unpersist()
    assert got == want and not kept
