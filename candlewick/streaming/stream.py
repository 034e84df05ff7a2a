"""Structured Streaming over the candle feed: current-candle upsert and daily bars.

Both read a stream of candle rows in arrival order and merge each micro-batch
into versioned state tables with ``foreachBatch``.  The stream's checkpoint
records which input was committed; the state tables are idempotent under a
replayed micro-batch, so a restart from the checkpoint neither loses nor
repeats work.

Late data: a row is too late when its candle time is more than 48 hours
below the greatest candle time among rows that arrived strictly earlier.
One row of state carries that maximum from one micro-batch to the next: as it was
before the last arrival time and with it, since rows of one arrival time may be cut
into several micro-batches. Within a micro-batch, the running maximum is taken over
one row per arrival time.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from candlewick.functions.columns import MIN_MS_TIMESTAMP, null_if_nan
from candlewick.operators.bars import resample_daily
from candlewick.operators.universe import join_dimension
from candlewick.schema import CANDLE_COLUMNS, PRICES
from candlewick.sources import store
from candlewick.streaming.current import merge_into_current, read_current

LATE_AFTER_MS = 48 * 3_600_000
BARS_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("candles", T.LongType()),
    T.StructField("date", T.DateType()),
])
#: Greatest candle time among rows that arrived before `arrived_at`, the latest arrival time, and up to it.
MARK = T.StructType([T.StructField("below_ms", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
                     T.StructField("through_ms", T.LongType())])
MARK_SCHEMA = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("before", MARK), T.StructField("after", MARK)])
DROPPED_SCHEMA = T.StructType([T.StructField("too_late", T.LongType()), T.StructField("seconds_based", T.LongType()),
                               T.StructField("epoch", T.LongType())])


def upsert_stream(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Start a query merging every micro-batch into the current-candle table; returns the query."""
    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_into_current(batch, table_path)

    writer = stream.select(*CANDLE_COLUMNS).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _previous_mark(spark: SparkSession, state: str, epoch_id: int) -> Row | None:
    """The mark left by all micro-batches before ``epoch_id``.

    The state also holds the mark from before its own micro-batch, so a replayed
    one starts from the same mark as its first attempt.
    """
    if not store.table_exists(spark, f"{state}/max-event"):
        return None
    row = store.read_table(spark, f"{state}/max-event", MARK_SCHEMA).first()
    return row["before"] if row["epoch"] == epoch_id else row["after"]


def flag_too_late(batch: DataFrame, mark: Row | None) -> DataFrame:
    """Adds ``_late``: candle time below (greatest earlier-arrived candle time - 48 h).

    Rows are first reduced to one per arrival time, so a bulk load with a single
    one is a single row. The running maximum over these is taken hour by hour,
    and continues from the maximum of all earlier hours.
    """
    hour = F.floor(F.unix_micros("ingested_at") / F.lit(3_600_000_000))
    arrivals = batch.select("ingested_at", "timestamp_ms")
    if mark:
        last = batch.sparkSession.createDataFrame([(mark["arrived_at"], mark["through_ms"])], arrivals.schema)
        arrivals = arrivals.unionByName(last)
    arrivals = arrivals.groupBy("ingested_at").agg(F.max("timestamp_ms").alias("_max")).withColumn("_hour", hour)
    # One row per arrival hour of this micro-batch: bounded by the time it spans, not by its rows.
    earlier_hours = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = arrivals.groupBy("_hour").agg(F.max("_max").alias("_hour_max")).select(
        "_hour", F.max("_hour_max").over(earlier_hours).alias("_prior"))
    same_hour = Window.partitionBy("_hour").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.lit(mark["below_ms"] if mark else None).cast("long"), F.col("_prior"), F.max("_max").over(same_hour))
    marks = arrivals.join(hours, "_hour").select("ingested_at", seen.alias("_seen"))
    late = F.coalesce(F.col("timestamp_ms") < F.col("_seen") - F.lit(LATE_AFTER_MS), F.lit(False))
    return join_dimension(batch, marks, "ingested_at", "left").withColumn("_late", late).drop("_seen")


def _next_mark(batch: DataFrame, mark: Row | None, arrived_at: dt.datetime | None) -> tuple | None:
    """The mark after a micro-batch whose latest arrival time is ``arrived_at``; None before the first row."""
    if arrived_at is None:
        return tuple(mark) if mark else None
    latest = max(arrived_at, mark["arrived_at"]) if mark else arrived_at
    found = batch.agg(F.max(F.when(F.col("ingested_at") < F.lit(latest), F.col("timestamp_ms"))).alias("below"),
                      F.max("timestamp_ms").alias("through")).first()
    before = [] if not mark else [mark["below_ms"] if mark["arrived_at"] == latest else mark["through_ms"]]
    below = max((ms for ms in (*before, found["below"]) if ms is not None), default=None)
    return below, latest, max(ms for ms in (mark and mark["through_ms"], found["through"]) if ms is not None)


def merge_bars_batch(batch: DataFrame, state: str, epoch_id: int) -> None:
    """Drop too-late and second-based rows, upsert the rest, recompute the touched days' bars."""
    spark = batch.sparkSession
    mark = _previous_mark(spark, state, epoch_id)
    flagged = flag_too_late(batch.select(*CANDLE_COLUMNS), mark).persist(StorageLevel.MEMORY_AND_DISK)
    stats = flagged.agg(
        F.max("ingested_at").alias("arrived_at"),
        F.count_if(F.col("_late")).alias("late"),
        F.count_if(~F.col("_late") & (F.col("timestamp_ms") < MIN_MS_TIMESTAMP)).alias("secs"),
    ).first()
    kept = flagged.filter(~F.col("_late") & (F.col("timestamp_ms") >= MIN_MS_TIMESTAMP)).drop("_late")
    days = merge_into_current(kept, f"{state}/kept-candles")
    if days:
        current = read_current(spark, f"{state}/kept-candles", days)
        clean = current.select("coin", "timestamp_ms", "seq", *[null_if_nan(p).alias(p) for p in PRICES])
        bars = resample_daily(clean)
        counted = current.groupBy("coin", F.col("candle_day").alias("date")).agg(
            F.count_distinct("timestamp_ms").alias("candles"))
        out = bars.join(counted, ["coin", "date"]).select(*BARS_SCHEMA.fieldNames())
        store.write_partitions(out.repartition("date"), f"{state}/bars", ["date"])
    dropped = spark.createDataFrame([(stats["late"], stats["secs"], epoch_id)], DROPPED_SCHEMA)
    dropped.coalesce(1).write.mode("append").parquet(f"{state}/dropped")
    marks = (epoch_id, tuple(mark) if mark else None, _next_mark(flagged, mark, stats["arrived_at"]))
    store.write_table(spark.createDataFrame([marks], MARK_SCHEMA).coalesce(1), f"{state}/max-event")
    flagged.unpersist()


def daily_bars_stream(stream: DataFrame, state: str, checkpoint: str, trigger: dict | None = None):
    """Start a query maintaining daily bars in ``state`` from the candle stream; returns the query."""
    writer = stream.select(*CANDLE_COLUMNS).writeStream.foreachBatch(
        lambda b, e: merge_bars_batch(b, state, e)
    ).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_bars(spark: SparkSession, state: str) -> DataFrame:
    bars = store.read_partitions(spark, f"{state}/bars", BARS_SCHEMA, ["date"])
    return bars.select("coin", "date", "open", "high", "low", "close", "candles")


def dropped_rows(spark: SparkSession, state: str) -> DataFrame:
    """Too-late and second-based rows dropped, per micro-batch; a replayed one counts once."""
    return spark.read.schema(DROPPED_SCHEMA).parquet(f"{state}/dropped").dropDuplicates(["epoch"])
