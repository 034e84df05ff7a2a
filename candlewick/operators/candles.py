"""Operators on the raw candle feed: versions, repeats, validation and delays.

The feed lands rows in arrival order.  A ``(coin, timestamp_ms, batch_id)``
triple identifies one delivery; a candle may be delivered again in a later
batch with a corrected close, and ``(ingested_at, batch_id)`` tells which
delivery is newer.  All reductions here are keyed by ``(coin, timestamp_ms)``
so a coin holding a large share of the rows is spread over many tasks.  Nearly
every candle is delivered once, so versions are picked by sorting, which spills
in runs, and not in hash tables, which would hold almost every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import MIN_MS_TIMESTAMP, ms_to_date, null_if_nan, timestamp_to_ms
from candlewick.schema import CANDLE_COLUMNS, PRICES

KEY = ["coin", "timestamp_ms"]
# Earliest plausible candle time (2000-01-01 00:00 UTC) in epoch milliseconds.
EARLIEST_VALID_MS = 946_684_800_000


def delivery_order() -> Column:
    """Total order of deliveries of one candle: later arrival wins, then the later batch.

    Packed exactly into one DECIMAL(38,0), ``micros(ingested_at) * 10^18 + batch_id``,
    because an ordering struct would turn every reduction into a sort-based
    aggregate; with a decimal key they stay hash aggregates with map-side
    partial aggregation.
    """
    dec = "decimal(38,0)"
    return (F.unix_micros("ingested_at").cast(dec) * F.lit(10**18).cast(dec)
            + F.col("batch_id").cast(dec))


def latest_delivery(candles: DataFrame, key: list[str] = KEY) -> DataFrame:
    """One row per key: the delivery with the greatest ``(ingested_at, batch_id)``.

    Repeated identical rows collapse to one.  Each map task already keeps only the
    newest row of a key, so a candle delivered over and over stays small.  A row
    without arrival time or batch has no place in the order: it gives way to all
    others, and alone it leaves only its key.
    """
    ordered = F.col("ingested_at").isNotNull() & F.col("batch_id").isNotNull()
    # The last key column varies most, so sorting by it first compares numbers and rarely texts.
    newest = Window.partitionBy(*reversed(key)).orderBy(ordered.desc(), F.col("ingested_at").desc(), F.col("batch_id").desc())
    kept = candles.withColumn("_cw_nth", F.row_number().over(newest)).filter(F.col("_cw_nth") == 1)
    return kept.select(*key, *[F.when(ordered, F.col(c)).alias(c) for c in candles.columns if c not in key])


def current_candles(candles: DataFrame) -> DataFrame:
    """The current version of every candle, all stored values kept as they are."""
    return latest_delivery(candles).select(*CANDLE_COLUMNS)


def upsert_candles(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge new deliveries into a current-candle table; newer deliveries replace older ones.

    Merging is associative and idempotent, so re-applying a batch changes nothing.
    """
    return current_candles(current.select(*CANDLE_COLUMNS).unionByName(deliveries.select(*CANDLE_COLUMNS)))


def dedupe_candles(candles: DataFrame) -> DataFrame:
    """Each distinct delivered row once; NaN equals NaN and NULL equals NULL."""
    return candles.select(*CANDLE_COLUMNS).dropDuplicates()


def millisecond_candles(candles: DataFrame) -> DataFrame:
    """Deliveries timed in milliseconds.

    The filter is on the candle's key, so it may come before versions are
    resolved, and lets Parquet skip row groups.
    """
    return candles.filter(F.col("timestamp_ms") >= MIN_MS_TIMESTAMP).select(*CANDLE_COLUMNS)


def usable_candles(candles: DataFrame) -> DataFrame:
    """Current versions of millisecond-timed candles with NaN prices read as NULL."""
    current = latest_delivery(millisecond_candles(candles))
    return current.select(
        "coin", "timestamp_ms", "seq", *[null_if_nan(p).alias(p) for p in PRICES]
    )


def second_based_rows(candles: DataFrame) -> DataFrame:
    """Rows whose timestamp looks like epoch seconds; they are quarantined, not used."""
    return candles.filter(F.col("timestamp_ms") < MIN_MS_TIMESTAMP).withColumn(
        "reason", F.lit("seconds_timestamp")
    )


def validation_reason() -> Column:
    """First broken rule of a candle row, NULL when the row passes."""
    prices = [F.col(p) for p in PRICES]
    ts = F.col("timestamp_ms")
    bad_ts = (ts < EARLIEST_VALID_MS) | (ts > timestamp_to_ms("ingested_at"))
    no_price = prices[0].isNull() & prices[1].isNull() & prices[2].isNull() & prices[3].isNull()
    nan_price = F.isnan(prices[0]) | F.isnan(prices[1]) | F.isnan(prices[2]) | F.isnan(prices[3])
    nonpositive = (
        F.coalesce(prices[0] <= 0, F.lit(False))
        | F.coalesce(prices[1] <= 0, F.lit(False))
        | F.coalesce(prices[2] <= 0, F.lit(False))
        | F.coalesce(prices[3] <= 0, F.lit(False))
    )
    high_below_low = F.coalesce(F.col("high") < F.col("low"), F.lit(False))
    return (
        F.when(F.coalesce(bad_ts, F.lit(True)), "bad_timestamp")
        .when(no_price, "no_price")
        .when(F.coalesce(nan_price, F.lit(False)), "nan_price")
        .when(nonpositive, "nonpositive_price")
        .when(high_below_low, "high_below_low")
    )


def validate_candles(candles: DataFrame) -> DataFrame:
    """Every failing row, repeats included, with the first rule it breaks."""
    return (
        candles.select(*CANDLE_COLUMNS)
        .withColumn("reason", validation_reason())
        .filter(F.col("reason").isNotNull())
    )


def candle_revisions(candles: DataFrame) -> DataFrame:
    """Candles delivered in two or more batches, with their first and latest close."""
    # One exchange on the candle key serves all steps.  Candles delivered once go first, so the
    # aggregations hold only the few others.
    repeated = (
        candles.select(*KEY, "batch_id", "close", "ingested_at")
        .withColumn("_cw_rows", F.count(F.lit(1)).over(Window.partitionBy(*KEY)))
        .filter(F.col("_cw_rows") > 1)
    )
    deliveries = (
        repeated.groupBy(*KEY, "batch_id")
        .agg(F.max("close").alias("close"), F.max("ingested_at").alias("ingested_at"))
        .withColumn("_cw_rank", delivery_order())
    )
    return (
        deliveries.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by("close", "_cw_rank").alias("first_close"),
            F.max_by("close", "_cw_rank").alias("last_close"),
            F.min_by("ingested_at", "_cw_rank").alias("first_ingested_at"),
            F.max_by("ingested_at", "_cw_rank").alias("last_ingested_at"),
        )
        .filter(F.col("versions") >= 2)
    )


def late_candle_audit(candles: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per coin and candle day: delivered rows, rows delivered late, and the longest delay."""
    delay_us = F.unix_micros("ingested_at") - F.col("timestamp_ms") * F.lit(1000)
    return (
        dedupe_candles(candles)
        .filter(F.col("timestamp_ms") >= MIN_MS_TIMESTAMP)
        .select("coin", ms_to_date("timestamp_ms").alias("date"), delay_us.alias("_delay_us"))
        .groupBy("coin", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay_us") > F.lit(late_after_hours * 3_600_000_000)).alias("late_rows"),
            F.max("_delay_us").alias("_max_us"),
        )
        .select(
            "coin", "date", "rows", "late_rows",
            F.floor(F.col("_max_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )
