"""Snapshot downloads taken in as they land, each once, into a lasting candle history.

The state holds one row per file, by micro-batch, and the versions of every
candle, by period.  Files count in the order in which they landed: a file's
candle enters the history when the history lacks it, or holds it from an older
fetch date.  Only such versions are kept.  They are enough to judge anew a candle
whose files reach the job out of order, so results do not depend on how the files
are batched.

The stream's checkpoint lies beside the state and tells which input was read.
A micro-batch that is replayed after a stop replaces its own rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.schema import PRICES
from candlewick.sources import snapshots as S
from candlewick.sources import store

#: Candle times of one partition of the history: 30 days.
PERIOD_MS = 30 * 86_400_000
FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("coin", T.StringType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType()),
    T.StructField("candles", T.LongType()), T.StructField("epoch", T.LongType()),
])
#: `added`: the history lacked the candle; `changed`: a price differs from the version replaced; `current`: not replaced since.
VERSION_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()), T.StructField("timestamp_ms", T.LongType()), *[T.StructField(p, T.DoubleType()) for p in PRICES],
    T.StructField("snapshot_date", T.DateType()), T.StructField("landed_at", T.TimestampType()),
    *[T.StructField(flag, T.BooleanType()) for flag in ("added", "changed", "current")], T.StructField("period", T.LongType()),
])
CANDLE = ["period", "coin", "timestamp_ms"]
VERSION = [*CANDLE, "snapshot_date", "landed_at", *PRICES]


def taken_files(spark: SparkSession, state: str) -> DataFrame:
    return store.read_partitions(spark, f"{state}/files", FILE_SCHEMA, ["epoch"])


def versions(spark: SparkSession, state: str) -> DataFrame:
    return store.read_partitions(spark, f"{state}/versions", VERSION_SCHEMA, ["period"])


def judge_versions(found: DataFrame) -> DataFrame:
    """The versions that entered the history when their files landed, with what each did to it.

    A coin has one file per fetch date, so date and landing time order a candle's versions.
    """
    landing = Window.partitionBy(*CANDLE).orderBy("landed_at", "snapshot_date")
    newest = F.max("snapshot_date").over(landing.rowsBetween(Window.unboundedPreceding, -1))
    entered = found.withColumn("_newest", newest).filter(F.col("_newest").isNull() | (F.col("snapshot_date") > F.col("_newest")))
    differs = reduce(or_, [~F.col(p).eqNullSafe(F.lag(p).over(landing)) for p in PRICES])
    added = F.col("_newest").isNull()
    return entered.select(*VERSION, added.alias("added"), (~added & differs).alias("changed"),
                          F.lead("snapshot_date").over(landing).isNull().alias("current"))


def take_in(batch: DataFrame, state: str, epoch: int) -> None:
    """Add the files of one micro-batch that no earlier one held; of files with one name the first landed counts."""
    spark = batch.sparkSession
    earlier = taken_files(spark, state).filter(F.col("epoch") != epoch).select("file_name")
    first = batch.groupBy("file_name").agg(F.min_by(F.struct("body", "landed_at"), "landed_at").alias("_file"))
    fresh = first.select("file_name", "_file.*").join(earlier, "file_name", "left_anti")
    parsed = S.parsed_files(fresh).persist(StorageLevel.MEMORY_AND_DISK)
    rows = S.parse_candles(S.accepted_files(fresh, parsed), keep=("landed_at",)).filter(F.col("timestamp_ms").isNotNull())
    found = rows.withColumn("period", F.floor(F.col("timestamp_ms") / PERIOD_MS)).groupBy(*CANDLE, "snapshot_date", "landed_at").agg(
        *[F.max_by(p, "seq").alias(p) for p in PRICES]).persist(StorageLevel.MEMORY_AND_DISK)
    # One value per 30 days of candle time.
    periods = [r[0] for r in found.select("period").distinct().collect()]
    if periods:
        stored = versions(spark, state).filter(F.col("period").isin(periods)).select(*VERSION)
        merged = stored.unionByName(found.select(*VERSION)).dropDuplicates([*CANDLE, "snapshot_date"])
        store.write_partitions(judge_versions(merged).hint("rebalance", "period"), f"{state}/versions", ["period"])
    counts = found.groupBy("coin", "snapshot_date").agg(F.count(F.lit(1)).alias("candles"))
    files = parsed.select("file_name", "coin", "snapshot_date", "landed_at", F.col("reason").isNull().alias("accepted"), "reason")
    files = files.join(counts, ["coin", "snapshot_date"], "left").withColumn("epoch", F.lit(epoch).cast("bigint"))
    store.write_partitions(files.fillna(0, ["candles"]).select(*FILE_SCHEMA.names), f"{state}/files", ["epoch"])
    found.unpersist()
    parsed.unpersist()


def ingest_stream(stream: DataFrame, state: str, trigger: dict | None = None):
    """Start a query that takes in snapshot files from ``stream`` into ``state``; returns the query."""
    writer = stream.select("file_name", "body", "landed_at").writeStream.foreachBatch(lambda batch, epoch: take_in(batch, state, epoch))
    return writer.option("checkpointLocation", f"{state}/checkpoint").trigger(**(trigger or {"availableNow": True})).start()


def file_report(spark: SparkSession, state: str) -> DataFrame:
    """Per file taken in: whether it was accepted, its candles, and how many it added to the history or changed there."""
    effects = versions(spark, state).groupBy("coin", "snapshot_date").agg(
        F.count_if("added").alias("added"), F.count_if("changed").alias("changed"))
    report = taken_files(spark, state).join(effects, ["coin", "snapshot_date"], "left").fillna(0, ["added", "changed"])
    return report.select("file_name", "coin", "snapshot_date", "accepted", "reason", "candles", "added", "changed")


def history(spark: SparkSession, state: str) -> DataFrame:
    """The current version of every candle."""
    return versions(spark, state).filter("current").select("coin", "timestamp_ms", *PRICES, "snapshot_date")
