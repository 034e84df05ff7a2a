"""Stored scores whose bar was incomplete, or corrected later, when they were made.

A score rests on one daily bar.  Candles of that day may have arrived, or been
corrected, after scoring ran.  The audit builds the bar twice, from the candles
known at scoring time and from all of them, in one pass over the candles.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import MIN_MS_TIMESTAMP, ms_to_date, null_if_nan, safe_div
from candlewick.operators.candles import delivery_order
from candlewick.operators.universe import join_dimension
from candlewick.schema import CANDLE_COLUMNS, PRICES

SCORE_KEY = ["run_date", "coin", "bar_date"]


def _bar(side: str) -> list[Column]:
    """The daily bar of the candle versions whose prices carry the prefix ``side``."""
    def priced(p: str) -> Column:
        return F.when(F.col(f"{side}_{p}").isNotNull(), F.col("timestamp_ms"))

    return [F.min_by(f"{side}_open", priced("open")).alias(f"{side}_open"), F.max(f"{side}_high").alias(f"{side}_high"),
            F.min(f"{side}_low").alias(f"{side}_low"), F.max_by(f"{side}_close", priced("close")).alias(f"{side}_close")]


def score_input_audit(scores: DataFrame, candles: DataFrame) -> DataFrame:
    """One row per score: candles and range volatility of its bar as known then and as known now.

    ``scores`` holds one row per run_date and coin, with bar_date and scored_at.
    ``restated`` tells whether any price of the bar differs; a score without a
    bar has 0 candles and is not restated.
    """
    usable = candles.filter(F.col("timestamp_ms") >= MIN_MS_TIMESTAMP).select(*CANDLE_COLUMNS)
    behind = join_dimension(usable.withColumn("bar_date", ms_to_date("timestamp_ms")), scores, ["coin", "bar_date"])
    ranked = behind.withColumn("_now", delivery_order())
    ranked = ranked.withColumn("_then", F.when(F.col("ingested_at") <= F.col("scored_at"), F.col("_now")))
    # Versions are resolved per candle first, so a coin with many candles is spread over many tasks.
    versions = ranked.groupBy(*SCORE_KEY, "timestamp_ms").agg(
        F.count("_then").alias("_known"),
        *[F.max_by(p, order).alias(f"{side}_{p}") for side, order in (("known", "_then"), ("final", "_now")) for p in PRICES])
    clean = versions.select(*SCORE_KEY, "timestamp_ms", "_known",
                            *[null_if_nan(f"{side}_{p}").alias(f"{side}_{p}") for side in ("known", "final") for p in PRICES])
    bars = clean.groupBy(*SCORE_KEY).agg(F.count_if(F.col("_known") > 0).alias("known_candles"),
                                         F.count(F.lit(1)).alias("final_candles"), *_bar("known"), *_bar("final"))
    restated = reduce(or_, [~F.col(f"known_{p}").eqNullSafe(F.col(f"final_{p}")) for p in PRICES])
    return scores.select(*SCORE_KEY).join(bars, SCORE_KEY, "left").select(
        *SCORE_KEY,
        *[F.coalesce(f"{side}_candles", F.lit(0)).cast("bigint").alias(f"{side}_candles") for side in ("known", "final")],
        *[(safe_div(F.col(f"{side}_high") - F.col(f"{side}_low"), f"{side}_open") * 100.0).alias(f"{side}_volatility")
          for side in ("known", "final")],
        restated.alias("restated"),
    )
