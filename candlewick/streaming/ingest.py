"""Restartable batch-by-batch ingest of the candle feed.

Delivery batches are applied in ascending ``batch_id`` order.  Consecutive
batches are grouped into commits.  A commit may touch the whole state, however
few batches it holds, so on a long backlog each takes at least as many batches
as went before it: their number grows with the logarithm of the backlog, and all
together cost a few rebuilds.  After a commit's data is written, its last
batch id replaces the one row of the commit log.  On restart the job resumes
after that batch.  A stop between the data write and the log write
makes the restart apply those batches again, which changes nothing because
the merge is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.ranking import global_row_number
from candlewick.sources import store
from candlewick.streaming.current import merge_into_current, read_current

LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])


class Stopped(RuntimeError):
    """Raised by ``stop_after`` to simulate a job stopped mid-way."""


def committed_through(spark: SparkSession, log_path: str) -> int | None:
    """Greatest batch id applied so far, None before the first commit."""
    if not store.table_exists(spark, log_path):
        return None
    return store.read_table(spark, log_path, LOG_SCHEMA).first()["batch_id"]


def pending(feed: DataFrame, after: int | None) -> DataFrame:
    return feed if after is None else feed.filter(F.col("batch_id") > after)


def group_ends(feed: DataFrame, after: int | None, size: int) -> list[int]:
    """Last batch id of each group of pending batches, from one scan of the feed.

    A group holds ``size`` batches, or as many as lie before it if these are more.
    """
    placed = global_row_number(feed.select("batch_id").filter("batch_id IS NOT NULL").distinct(), [F.col("batch_id").asc()], "place")
    total = placed.count()
    place = 0 if after is None else placed.filter(F.col("batch_id") <= after).count()
    places = []
    while place < total:
        place = min(total, place + max(size, place))
        places.append(place)
    return sorted(r["batch_id"] for r in placed.filter(F.col("place").isin(places)).collect()) if places else []


def apply_feed(feed: DataFrame, log_path: str, apply: Callable[[DataFrame], None],
               batches_per_commit: int = 1000, stop_after: int | None = None) -> int:
    """Apply pending batches in order through ``apply``, committing them in groups of ``batches_per_commit`` or more.

    ``stop_after`` stops after that many commits (None: run to the end).
    Returns the number of commits made.
    """
    spark = feed.sparkSession
    done = committed_through(spark, log_path)
    commits = 0
    for last in group_ends(feed, done, batches_per_commit):
        apply(pending(feed, done).filter(F.col("batch_id") <= last))
        store.write_table(spark.createDataFrame([(last,)], LOG_SCHEMA).coalesce(1), log_path)
        done = last
        commits += 1
        if stop_after is not None and commits >= stop_after:
            raise Stopped(f"stopped after {commits} commits")
    return commits


def restartable_ingest(feed: DataFrame, table_path: str, log_path: str, batches_per_commit: int = 1000,
                       stop_after: int | None = None) -> int:
    """Maintain the current-candle table at ``table_path`` from the feed, batch by batch."""
    return apply_feed(feed, log_path, lambda rows: merge_into_current(rows, table_path),
                      batches_per_commit, stop_after)


def current_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_current(spark, table_path).drop("candle_day")
