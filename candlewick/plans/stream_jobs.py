"""Incremental and streaming jobs over the candle feed of a data folder: each takes ``(spark, folder)``.

The feed table is applied in ascending delivery-batch order, committed in
groups of batches, into state kept under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import work_path
from candlewick.sources import tables
from candlewick.streaming import incremental, ingest, snapshots, stream


def restartable_candle_ingest(spark: SparkSession, folder: str, batches_per_commit: int = 1000) -> DataFrame:
    """The current-candle table after applying every delivery batch with a commit log."""
    root = work_path(spark, "candle-ingest")
    ingest.restartable_ingest(tables.candles(spark, folder), f"{root}/table", f"{root}/log", batches_per_commit)
    return ingest.current_table(spark, f"{root}/table")


def incremental_indicators(spark: SparkSession, folder: str, batches_per_commit: int = 1000) -> DataFrame:
    """The 23 raw indicators per bar, maintained commit by commit over the whole feed."""
    root = work_path(spark, "incremental-indicators")
    incremental.incremental_indicators(tables.candles(spark, folder), root, batches_per_commit)
    return incremental.read_indicators(spark, root)


def incremental_feature_table(spark: SparkSession, folder: str, batches_per_commit: int = 3000) -> DataFrame:
    """The 26-column feature table with labels, medians and fills, maintained commit by commit over the whole feed."""
    root = work_path(spark, "incremental-features")
    incremental.incremental_features(tables.candles(spark, folder), root, batches_per_commit)
    return incremental.read_feature_table(spark, root)


def streaming_candle_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current-candle table, kept by upsert from the feed read as a stream."""
    root = work_path(spark, "stream-upsert")
    stream.upsert_stream(tables.candle_stream(spark, folder), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return ingest.current_table(spark, f"{root}/table")


def streaming_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars from the feed read as a stream, without candles that arrive over 48 hours late."""
    root = work_path(spark, "stream-bars")
    stream.daily_bars_stream(tables.candle_stream(spark, folder), f"{root}/state", f"{root}/checkpoint").awaitTermination()
    return stream.read_bars(spark, f"{root}/state")


def streaming_snapshot_ingest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """What every snapshot file added to the candle history or changed there, the files read as a stream.

    The history is kept under ``state``; a later run with the same folder reads only files that are new.
    """
    state = state or work_path(spark, "snapshot-ingest")
    snapshots.ingest_stream(tables.stream_table(spark, folder, "snapshot_files"), state).awaitTermination()
    return snapshots.file_report(spark, state)
