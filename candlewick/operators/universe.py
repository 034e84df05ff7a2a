"""The configured coin universe: membership, lookbacks and price history for charts.

The universe is a dimension table (one row per configured coin).  Joins to
it broadcast only after its row count has been checked against a bound;
above the bound they fall back to a shuffle join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import MS_PER_DAY, ms_to_timestamp

DEFAULT_LOOKBACK_DAYS = 180
# Trailing chart horizons by name, in days.
HORIZONS = {"1y": 365, "30d": 30, "1d": 1}
BROADCAST_MAX_ROWS = 1_000_000


def universe(assets: DataFrame) -> DataFrame:
    """Coins configured for download and ranking, with their lookback (NULL read as 180)."""
    return assets.filter(F.col("in_universe")).select(
        "coin", F.coalesce("lookback_days", F.lit(DEFAULT_LOOKBACK_DAYS)).cast("int").alias("lookback_days")
    )


def join_dimension(facts: DataFrame, dim: DataFrame, on: str, how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a small dimension, broadcasting it only when its counted size is within ``max_rows``."""
    rows = dim.count()
    side = F.broadcast(dim) if rows <= max_rows else dim
    return facts.join(side, on, how)


def as_of_ms(as_of: dt.datetime) -> int:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return int(as_of.timestamp() * 1000)


def restrict_to_universe(candles: DataFrame, assets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Candle rows of universe coins within each coin's lookback ending at ``as_of``.

    ``as_of - lookback < time <= as_of`` is compared in epoch milliseconds, so
    no session time zone is involved.  Rows are kept exactly as stored.
    """
    end = as_of_ms(as_of)
    cols = candles.columns
    joined = join_dimension(candles.filter(F.col("timestamp_ms") <= end), universe(assets), "coin")
    start = F.lit(end) - F.col("lookback_days").cast("long") * MS_PER_DAY
    return joined.filter(F.col("timestamp_ms") > start).select(*cols)


def check_horizons(horizons: dict[str, int]) -> dict[str, int]:
    unknown = sorted(set(horizons) - set(HORIZONS))
    if unknown:
        raise ValueError(f"unknown horizon names: {unknown}; known: {sorted(HORIZONS)}")
    return horizons


def price_history(candles: DataFrame, assets: DataFrame, as_of: dt.datetime,
                  horizons: dict[str, int] | None = None) -> DataFrame:
    """Close series of universe coins for each trailing horizon ending at ``as_of``.

    ``candles`` are clean current candles (coin, timestamp_ms, close).  A candle
    appears once for every horizon that covers it; the horizon list is exploded
    per row, so no join against the horizons is needed.
    """
    horizons = check_horizons(dict(HORIZONS if horizons is None else horizons))
    end = as_of_ms(as_of)
    longest = max(horizons.values())
    members = universe(assets).select("coin")
    recent = candles.filter((F.col("timestamp_ms") <= end) & (F.col("timestamp_ms") > end - longest * MS_PER_DAY))
    inside = join_dimension(recent.select("coin", "timestamp_ms", "close"), members, "coin", "left_semi")
    hs = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(d).alias("days")) for n, d in horizons.items()])
    exploded = inside.select("*", F.explode(hs).alias("_h"))
    kept = exploded.filter(F.col("timestamp_ms") > F.lit(end) - F.col("_h.days").cast("long") * MS_PER_DAY)
    return kept.select(
        "coin", F.col("_h.name").alias("horizon"), ms_to_timestamp("timestamp_ms").alias("ts"), "close"
    )
