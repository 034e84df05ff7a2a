"""Restartable and incremental jobs: a stop and restart gives the full computation."""

from __future__ import annotations

import contextlib
import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.operators import bars as B
from candlewick.operators import candles as C
from candlewick.plans import features
from candlewick.schema import CANDLE_SCHEMA
from candlewick.sources import tables
from candlewick.streaming import incremental, ingest
from tests.compare import assert_same_rows, rows_of_spark


def test_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    feed = tables.candles(spark, sf001)
    with pytest.raises(ingest.Stopped):
        ingest.restartable_ingest(feed, f"{scratch}/t", f"{scratch}/log", batches_per_commit=400, stop_after=2)
    ingest.restartable_ingest(feed, f"{scratch}/t", f"{scratch}/log", batches_per_commit=400)
    got = ingest.current_table(spark, f"{scratch}/t")
    assert_same_rows(rows_of_spark(got), rows_of_spark(C.current_candles(feed)), "restartable ingest")
    first = ingest.committed_through(spark, f"{scratch}/log")
    assert ingest.restartable_ingest(feed, f"{scratch}/t", f"{scratch}/log") == 0
    assert ingest.committed_through(spark, f"{scratch}/log") == first


def test_reapplying_a_batch_changes_nothing(spark, sf001, scratch):
    feed = tables.candles(spark, sf001)
    from candlewick.streaming.current import merge_into_current
    merge_into_current(feed, f"{scratch}/t")
    merge_into_current(feed.limit(500), f"{scratch}/t")
    got = ingest.current_table(spark, f"{scratch}/t")
    assert_same_rows(rows_of_spark(got), rows_of_spark(C.current_candles(feed)), "re-applied batch")


def test_incremental_indicators_equal_full_recomputation(spark, sf001, scratch):
    feed = tables.candles(spark, sf001)
    with pytest.raises(ingest.Stopped):
        incremental.incremental_indicators(feed, scratch, batches_per_commit=600, stop_after=1)
    incremental.incremental_indicators(feed, scratch, batches_per_commit=600)
    got = incremental.read_indicators(spark, scratch)
    want = features.raw_indicator_table(B.daily_bars(feed))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), "incremental indicators")


def test_feature_table_equals_a_rebuild_after_every_commit(spark, sf001, scratch):
    # Some seven weeks of candles, with the late and corrected ones.
    feed = tables.candles(spark, sf001).filter("timestamp_ms BETWEEN 1777000000000 AND 1781300000000").cache()
    ids = sorted(r[0] for r in feed.select("batch_id").distinct().collect())
    size = -(-len(ids) // 3)
    for commit in range(3):
        with contextlib.suppress(ingest.Stopped):
            incremental.incremental_features(feed, scratch, size, stop_after=1)
        so_far = feed.filter(F.col("batch_id") <= ids[min(len(ids), (commit + 1) * size) - 1])
        want = features.feature_table(B.daily_bars(so_far))
        assert_same_rows(rows_of_spark(incremental.read_feature_table(spark, scratch)), rows_of_spark(want), f"commit {commit}")
    assert incremental.incremental_features(feed, scratch, size) == 0


def test_a_long_backlog_takes_few_commits(spark):
    # Made-up batch ids.
    feed = spark.range(10_000).withColumnRenamed("id", "batch_id")
    ends = ingest.group_ends(feed, None, 100)
    assert ends == [99, 199, 399, 799, 1599, 3199, 6399, 9999]
    assert ingest.group_ends(feed, 399, 100) == ends[3:]
    assert ingest.group_ends(feed, 9999, 100) == []


def test_indicator_state_holds_no_labels(spark, scratch):
    # Made-up candles of two days.
    rows = [("coin", 1_777_000_000_000 + d * 86_400_000, 1.0, 2.0, 0.5, 1.5, d, d, dt.datetime(2026, 5, 1 + d)) for d in range(2)]
    incremental.incremental_indicators(spark.createDataFrame(rows, CANDLE_SCHEMA), scratch)
    assert "target" not in spark.read.parquet(f"{scratch}/indicators/commit=0").columns
    assert incremental.read_indicators(spark, scratch).count() == 2
