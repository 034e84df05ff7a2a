"""Incrementally maintained indicators and feature table, equal to a full recomputation after every commit.

An indicator of a bar depends only on its coin's bars up to that bar, but a
late or revised candle changes its bar and every later indicator of the coin.
So the state keeps current candles and bars by day, and indicators by bucket of
coins.  A commit merges its candles into the days it touches, makes the bars of
those days anew, and then the indicators of the buckets whose coins it holds;
these read daily bars, never candles.

A coin's deciles depend only on its own bars, so the feature table keeps its labels with its
indicators.  The medians that fill gaps depend on all coins: they are taken anew
from the stored rows at each commit and kept beside them, and gaps are filled on
reading.  A new median therefore rewrites no row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.columns import MIN_MS_TIMESTAMP, null_if_nan
from candlewick.operators import cleaning
from candlewick.operators.bars import resample_daily
from candlewick.plans.features import labelled_bars, raw_indicator_table
from candlewick.schema import FEATURE_TABLE_SCHEMA, INDICATOR_SCHEMA, PRICES
from candlewick.sources import store
from candlewick.streaming.current import merge_into_current, read_current
from candlewick.streaming.ingest import apply_feed

Derive = Callable[[DataFrame], DataFrame]
BUCKETS = 32
KIND = "coin_bucket"
OUT_SCHEMA = T.StructType(FEATURE_TABLE_SCHEMA.fields + [T.StructField(KIND, T.IntegerType())])
MEDIAN_SCHEMA = T.StructType([T.StructField("feature", T.StringType()), T.StructField("median", T.DoubleType()),
                              T.StructField("filled_rows", T.LongType())])
BAR_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()), *[T.StructField(p, T.DoubleType()) for p in PRICES], T.StructField("date", T.DateType()),
])


def with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn(KIND, F.pmod(F.xxhash64("coin"), F.lit(BUCKETS)).cast("int"))


def renew_bars(spark: SparkSession, state: str, days: list) -> None:
    """Daily bars of ``days`` from the current candles, committed together."""
    usable = read_current(spark, f"{state}/candles", days).filter(F.col("timestamp_ms") >= MIN_MS_TIMESTAMP)
    bars = resample_daily(usable.select("coin", "timestamp_ms", "seq", *[null_if_nan(p).alias(p) for p in PRICES]))
    store.write_partitions(bars.select(*BAR_SCHEMA.names).repartition("date"), f"{state}/bars", ["date"])


def renew_indicators(spark: SparkSession, state: str, buckets: list[int], derive: Derive) -> None:
    """What ``derive`` makes of the daily bars of every coin in ``buckets``, committed together."""
    bars = with_bucket(store.read_partitions(spark, f"{state}/bars", BAR_SCHEMA, ["date"])).filter(F.col(KIND).isin(buckets))
    out = with_bucket(derive(bars.drop(KIND)))
    store.write_partitions(out.hint("rebalance", KIND), f"{state}/indicators", [KIND])


def labelled_table(bars: DataFrame) -> DataFrame:
    return labelled_bars(bars).select(*FEATURE_TABLE_SCHEMA.fieldNames())


def apply_candles(rows: DataFrame, state: str, derive: Derive) -> None:
    """Merge delivered candles into the state and renew what depends on them."""
    spark = rows.sparkSession
    renew_bars(spark, state, merge_into_current(rows, f"{state}/candles"))
    renew_indicators(spark, state, [r[0] for r in with_bucket(rows).select(KIND).distinct().collect()], derive)


def incremental_indicators(feed: DataFrame, state: str, batches_per_commit: int = 1000,
                           stop_after: int | None = None) -> int:
    """Apply the feed in ascending batch order, committing indicator rows per group of batches."""
    return apply_feed(feed, f"{state}/log", lambda rows: apply_candles(rows, state, raw_indicator_table),
                      batches_per_commit, stop_after)


def read_labelled(spark: SparkSession, state: str) -> DataFrame:
    return store.read_partitions(spark, f"{state}/indicators", OUT_SCHEMA, [KIND]).drop(KIND)


def read_indicators(spark: SparkSession, state: str) -> DataFrame:
    """The raw indicators of either kind of state; labels, where it has them, are left out."""
    return read_labelled(spark, state).select(*INDICATOR_SCHEMA.fieldNames())


def incremental_features(feed: DataFrame, state: str, batches_per_commit: int = 1000,
                         stop_after: int | None = None) -> int:
    """Apply the feed in ascending batch order, committing the feature table per group of batches."""
    def apply(rows: DataFrame) -> None:
        apply_candles(rows, state, labelled_table)
        medians = cleaning.column_medians(cleaning.drop_warmup(read_labelled(rows.sparkSession, state)))
        store.write_table(medians.coalesce(1), f"{state}/medians")

    return apply_feed(feed, f"{state}/log", apply, batches_per_commit, stop_after)


def read_feature_table(spark: SparkSession, state: str) -> DataFrame:
    """The feature table as of the last commit, gaps filled with that commit's medians."""
    warm = cleaning.drop_warmup(read_labelled(spark, state))
    medians = store.read_table(spark, f"{state}/medians", MEDIAN_SCHEMA)
    return cleaning.project_feature_table(cleaning.impute_defaults(cleaning.impute_medians(warm, medians)))
