"""candlewick: daily volatility analytics on price candles, built on Spark SQL and MLlib.

The library turns a raw candle feed (or raw JSON snapshot downloads) into daily
OHLC bars, 23 trend, momentum and volatility indicators, a next-day volatility
label, a cleaned feature table, a tuned boosted-tree model and a daily ranking
of assets by their chance of a volatile next day.  Every step is a
``DataFrame -> DataFrame`` operator so that plans stay lazy and Catalyst can
prune, push down and share work.
"""

from candlewick.schema import FEATURES, FEATURE_TABLE_COLUMNS

__all__ = ["FEATURES", "FEATURE_TABLE_COLUMNS"]
