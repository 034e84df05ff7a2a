"""A keyed current-candle table maintained by upsert, day by day.

The table is laid out by the candle's UTC day, as late and revised candles
touch few days.  A merge reads only the days its rows touch, reduces old and
new rows to the latest delivery per ``(coin, timestamp_ms)`` and commits those
days as a new version; the rest of the table is not rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.columns import ms_to_date
from candlewick.operators.candles import latest_delivery
from candlewick.schema import CANDLE_COLUMNS, CANDLE_SCHEMA
from candlewick.sources import store

DAY = "candle_day"
TABLE_SCHEMA = T.StructType(CANDLE_SCHEMA.fields + [T.StructField(DAY, T.DateType())])


def read_current(spark: SparkSession, path: str, days: list | None = None) -> DataFrame:
    """Current candles with their day; ``days`` limits the days read."""
    # A candle without a time has no day; Spark names that partition itself.
    only = None if days is None else {f"{DAY}={day or '__HIVE_DEFAULT_PARTITION__'}" for day in days}
    return store.read_partitions(spark, path, TABLE_SCHEMA, [DAY], only=only)


def merge_into_current(batch: DataFrame, path: str) -> list:
    """Upsert ``batch`` into the table at ``path``; returns the days it touched.

    Newer deliveries (greater ``(ingested_at, batch_id)``) replace older ones,
    an older late delivery never overwrites a newer one, and repeats collapse.
    """
    spark = batch.sparkSession
    rows = batch.select(*CANDLE_COLUMNS).withColumn(DAY, ms_to_date("timestamp_ms"))
    # This reads one column of the batch, which costs less than keeping all of it.
    days = [r[0] for r in rows.select(DAY).distinct().collect()]
    if days:
        old = read_current(spark, path, days)
        merged = latest_delivery(old.unionByName(rows), ["coin", "timestamp_ms"]).select(*CANDLE_COLUMNS, DAY)
        # Rebalancing keeps a day's rows together but splits a day that is too large for one task.
        store.write_partitions(merged.hint("rebalance", DAY), path, [DAY])
    return days
