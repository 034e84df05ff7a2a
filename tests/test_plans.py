"""Physical plans of the feature path: native expressions, hash aggregation, few exchanges."""

from __future__ import annotations

import re

from candlewick.operators import bars as B
from candlewick.operators import candles as C
from candlewick.plans import candle_jobs, features
from candlewick.sources import tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_path_stays_native_and_partitioned(spark, sf001):
    plan = physical(features.labelled_bars(B.daily_bars(tables.candles(spark, sf001))))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SortAggregate" not in plan
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2
    assert all("coin" in e for e in exchanges)
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all("coin" in w for w in windows)


def test_scan_prunes_columns_and_pushes_the_time_filter(spark, sf001):
    plan = physical(B.daily_bars(tables.candles(spark, sf001)).select("coin", "date", "close"))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "GreaterThanOrEqual(timestamp_ms,1000000000000)" in scan
    assert "high" not in scan.split("ReadSchema:")[1]


def test_current_versions_are_picked_without_hash_tables(spark, sf001):
    assert "HashAggregate" not in physical(C.current_candles(tables.candles(spark, sf001)))


def test_revisions_drop_candles_delivered_once_before_aggregating(spark, sf001):
    plan = physical(C.candle_revisions(tables.candles(spark, sf001)))
    below = plan[plan.rindex("HashAggregate"):]
    assert "_cw_rows" in below and "Window" in below
    assert plan.count("Exchange hashpartitioning") == 1


def test_round_trip_writes_the_rows_once(spark, sf001, monkeypatch):
    written, write = [], candle_jobs.write_features
    monkeypatch.setattr(candle_jobs, "write_features", lambda table, path: written.append(write(table, path)))
    rows = candle_jobs.feature_table_roundtrip(spark, sf001).count()
    assert rows > 0 and [spark.read.parquet(folder).count() for folder in written] == [0, rows]


def test_stored_feature_table_leaves_no_cached_rows(spark, sf001):
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert candle_jobs.candle_feature_table(spark, sf001).count() > 0
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= before
