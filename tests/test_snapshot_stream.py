"""Snapshot files taken in as a stream: same report and history however they are batched, and after a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from candlewick.plans import snapshot_jobs, stream_jobs
from candlewick.schema import PRICES
from candlewick.sources import snapshots as S
from candlewick.sources import tables
from candlewick.streaming import snapshots as I
from tests.compare import assert_same_rows, rows_of_spark


def one_by_one(files) -> tuple[list[tuple], list[tuple]]:
    """Report and history from a plain loop over the files in landing order."""
    candles = {}
    for r in S.parse_candles(S.accepted_files(files)).filter("timestamp_ms IS NOT NULL").orderBy("seq").collect():
        candles.setdefault((r.coin, r.snapshot_date), {})[r.timestamp_ms] = tuple(r[p] for p in PRICES)
    landed = {r.file_name: r.landed_at for r in files.select("file_name", "landed_at").collect()}
    held, report = {}, []
    for f in sorted(S.screen_files(files).collect(), key=lambda f: (landed[f.file_name], f.file_name)):
        own = candles.get((f.coin, f.snapshot_date), {})
        added = changed = 0
        for ms, prices in own.items():
            before = held.get((f.coin, ms))
            if before is None or f.snapshot_date > before[1]:
                added += before is None
                changed += before is not None and before[0] != prices
                held[f.coin, ms] = (prices, f.snapshot_date)
        report.append((f.file_name, f.coin, f.snapshot_date, f.accepted, f.reason, len(own), added, changed))
    return report, [(coin, ms, *prices, day) for (coin, ms), (prices, day) in held.items()]


def test_report_equals_files_taken_one_by_one(spark, sf001, scratch):
    files = tables.snapshot_files(spark, sf001)
    report, held = one_by_one(files)
    assert any(r[6] for r in report) and any(r[7] for r in report)
    assert_same_rows(rows_of_spark(stream_jobs.streaming_snapshot_ingest(spark, sf001, scratch)), report, "one micro-batch")
    assert_same_rows(rows_of_spark(I.history(spark, scratch)), held, "history")
    assert_same_rows(rows_of_spark(I.history(spark, scratch)), rows_of_spark(snapshot_jobs.snapshot_archive(spark, sf001)), "archive")


def test_batches_out_of_order_and_restarts_change_nothing(spark, sf001, scratch):
    files = tables.snapshot_files(spark, sf001)
    folder, state = f"{scratch}/in", f"{scratch}/state"
    os.mkdir(folder)
    part = F.pmod(F.xxhash64("file_name"), F.lit(3))
    for i in range(3):
        files.filter(part == i).coalesce(1).write.mode("append").parquet(f"{folder}/snapshot_files.parquet")
        if i == 1:
            stream_jobs.streaming_snapshot_ingest(spark, folder, state)
            I.take_in(files.filter(part <= 1), state, 0)
    stream_jobs.streaming_snapshot_ingest(spark, folder, state)
    report, held = one_by_one(files)
    assert_same_rows(rows_of_spark(I.file_report(spark, state)), report, "three parts")
    assert_same_rows(rows_of_spark(I.history(spark, state)), held, "history of three parts")
