"""Jobs over the candle feed of a data folder: each takes ``(spark, folder)``.

``folder`` holds the input tables as ``{name}.parquet``.  Every job reads
whole tables and returns a lazy DataFrame, except where the job itself writes
a table (the feature table, quarantines), in which case it returns the table
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import bars as B
from candlewick.operators import candles as C
from candlewick.operators import cleaning, indicators as I, intervals, labels, ranking, volumes
from candlewick.plans import features
from candlewick.schema import CANDLE_SCHEMA, FEATURE_TABLE_SCHEMA, MEDIAN_FILLED
from candlewick.session import work_path
from candlewick.sources import store, tables


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.daily_bars(tables.candles(spark, folder))


# ----------------------------------------------------------------------------- feed maintenance


def current_candles(spark: SparkSession, folder: str) -> DataFrame:
    """One current version per (coin, timestamp_ms), upserted into a keyed table and read back."""
    feed = tables.candles(spark, folder)
    path = work_path(spark, "current-candles")
    empty = spark.createDataFrame([], CANDLE_SCHEMA)
    store.write_table(C.upsert_candles(empty, feed), path)
    return store.read_table(spark, path, CANDLE_SCHEMA)


def dedupe_candles(spark: SparkSession, folder: str) -> DataFrame:
    return C.dedupe_candles(tables.candles(spark, folder))


def validate_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Failing rows with their reason, written to a quarantine table and read back."""
    failing = C.validate_candles(tables.candles(spark, folder))
    path = work_path(spark, "candle-quarantine")
    store.write_table(failing, path)
    return store.read_table(spark, path, failing.schema)


def candle_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return C.candle_revisions(tables.candles(spark, folder))


def late_candle_audit(spark: SparkSession, folder: str) -> DataFrame:
    return C.late_candle_audit(tables.candles(spark, folder))


# ----------------------------------------------------------------------------- bars and indicators


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return _bars(spark, folder)


def bar_spacing_audit(spark: SparkSession, folder: str) -> DataFrame:
    return B.bar_spacing_audit(_bars(spark, folder))


def intraday_return(spark: SparkSession, folder: str) -> DataFrame:
    return I.intraday_return(_bars(spark, folder)).select("coin", "date", "return_pct")


def range_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return I.range_volatility(_bars(spark, folder)).select("coin", "date", "volatility_1d")


def parkinson_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return I.parkinson_volatility(_bars(spark, folder)).select("coin", "date", "parkinson_vol")


def log_return(spark: SparkSession, folder: str) -> DataFrame:
    return I.log_return(_bars(spark, folder)).select("coin", "date", "log_return")


def rolling_return_std(spark: SparkSession, folder: str) -> DataFrame:
    df = I.rolling_return_std(I.intraday_return(_bars(spark, folder)))
    return df.select("coin", "date", "ret_std_3d")


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    return I.moving_averages(_bars(spark, folder)).select("coin", "date", "ma_5d", "ma_10d")


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    return I.rsi(_bars(spark, folder)).select("coin", "date", "rsi_14d")


def rolling_range_volatility(spark: SparkSession, folder: str) -> DataFrame:
    df = I.rolling_range_volatility(I.range_volatility(_bars(spark, folder)))
    return df.select("coin", "date", "volatility_3d", "volatility_7d")


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    return I.bollinger(_bars(spark, folder)).select(
        "coin", "date", "bb_middle", "bb_upper", "bb_lower", "bb_width", "bb_pos"
    )


def momentum(spark: SparkSession, folder: str) -> DataFrame:
    return I.momentum(_bars(spark, folder)).select("coin", "date", "mom_5d", "mom_10d")


def ema_close(spark: SparkSession, folder: str) -> DataFrame:
    return I.ema_close(_bars(spark, folder)).select("coin", "date", "ema_12", "ema_26")


def macd(spark: SparkSession, folder: str) -> DataFrame:
    return I.macd(_bars(spark, folder)).select("coin", "date", "macd", "macd_signal", "macd_diff")


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    df = I.realized_volatility(I.log_return(_bars(spark, folder)))
    return df.select("coin", "date", "realized_vol_5d", "realized_vol_10d", "realized_vol_30d")


def ewm_volatility(spark: SparkSession, folder: str) -> DataFrame:
    df = I.ewm_volatility(I.log_return(_bars(spark, folder)))
    return df.select("coin", "date", "ewm_vol_5d", "ewm_vol_10d", "ewm_vol_30d")


def vol_of_vol(spark: SparkSession, folder: str) -> DataFrame:
    df = I.vol_of_vol(I.realized_volatility(I.log_return(_bars(spark, folder)), (5,)))
    return df.select("coin", "date", "vol_of_vol_10d")


def next_volatility(spark: SparkSession, folder: str) -> DataFrame:
    df = I.next_volatility(I.range_volatility(_bars(spark, folder)))
    return df.select("coin", "date", "next_volatility")


# ----------------------------------------------------------------------------- labels


def volatility_deciles(spark: SparkSession, folder: str) -> DataFrame:
    df = I.next_volatility(I.range_volatility(_bars(spark, folder)))
    return labels.volatility_deciles(df).select("coin", "date", "next_volatility", "volatility_rank")


def approx_volatility_deciles(spark: SparkSession, folder: str) -> DataFrame:
    df = I.next_volatility(I.range_volatility(_bars(spark, folder))).select("coin", "date", "next_volatility")
    return labels.approx_volatility_deciles(df).select("coin", "date", "next_volatility", "volatility_rank")


def volatility_target(spark: SparkSession, folder: str) -> DataFrame:
    df = I.next_volatility(I.range_volatility(_bars(spark, folder)))
    return labels.volatility_target(labels.volatility_deciles(df)).select(
        "coin", "date", "volatility_rank", "target"
    )


# ----------------------------------------------------------------------------- cleaning and the table


def drop_warmup(spark: SparkSession, folder: str) -> DataFrame:
    return features.warm_rows(_bars(spark, folder)).select(*FEATURE_TABLE_SCHEMA.fieldNames())


def impute_medians(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.column_medians(features.warm_rows(_bars(spark, folder)), MEDIAN_FILLED)


def approx_impute_medians(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.approx_column_medians(features.warm_rows(_bars(spark, folder)), MEDIAN_FILLED)


def impute_defaults(spark: SparkSession, folder: str) -> DataFrame:
    filled = cleaning.impute_defaults(features.warm_rows(_bars(spark, folder)))
    return filled.select("coin", "date", "rsi_14d", "bb_pos", "mom_5d", "mom_10d",
                         "macd", "macd_signal", "macd_diff", "ma_10d")


def build_candle_feature_table(spark: SparkSession, candles: DataFrame, path: str) -> DataFrame:
    """Quarantine second-based rows, build the feature table, write it at ``path`` and read it back."""
    store.write_table(C.second_based_rows(candles), f"{path}/quarantine")
    features.store_feature_table(B.daily_bars(candles), lambda table: write_features(table, f"{path}/features"))
    return store.read_table(spark, f"{path}/features", FEATURE_TABLE_SCHEMA)


def candle_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 26-column feature table from the candle feed, written as a table and read back."""
    return build_candle_feature_table(spark, tables.candles(spark, folder), work_path(spark, "feature-table"))


def interval_bars(spark: SparkSession, folder: str, every: tuple[str, ...] = ("1h", "1d", "1w")) -> DataFrame:
    """Open-high-low-close bars of several lengths from one pass over the candles."""
    return intervals.interval_bars(tables.candles(spark, folder), every)


def volume_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Traded volume, its average price and volume-weighted averages of the close per daily bar."""
    return volumes.volume_indicators(tables.candles(spark, folder), tables.candle_volumes(spark, folder))


def point_in_time_feature_table(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The feature table without hindsight, for honest backtests, written at ``path`` over the one before."""
    path = path or work_path(spark, "point-in-time-features")
    write_features(features.point_in_time_table(_bars(spark, folder)), path)
    return read_features(spark, path)


class EmptyFeatureTable(ValueError):
    """Raised when a feature table read for training has no rows."""


def write_features(table: DataFrame, path: str) -> str:
    """Store the feature table at ``path``, replacing the one stored before.

    Each file is ordered by coin, then date.  The rows arrive clustered by coin
    from the indicator windows, so a sort within partitions orders the output
    without another shuffle.
    """
    ordered = table.select(*FEATURE_TABLE_SCHEMA.fieldNames()).sortWithinPartitions("coin", "date")
    return store.write_table(ordered, path)


def read_features(spark: SparkSession, path: str, for_training: bool = False) -> DataFrame:
    """The stored feature table with its fixed schema; missing is an error, and empty too for training."""
    table = store.read_table(spark, path, FEATURE_TABLE_SCHEMA)
    if for_training and table.limit(1).count() == 0:
        raise EmptyFeatureTable(f"feature table at {path} has no rows")
    return table


def feature_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table over an earlier one and read it back with its fixed schema."""
    path = work_path(spark, "feature-roundtrip")
    write_features(spark.createDataFrame([], FEATURE_TABLE_SCHEMA), f"{path}/features")
    build_candle_feature_table(spark, tables.candles(spark, folder), path)
    return read_features(spark, f"{path}/features", for_training=True)


#: Every text is quoted, quotes are doubled and line breaks kept, as other CSV tools expect.
CSV = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_features(table: DataFrame, path: str) -> str:
    """Store the feature table as CSV at ``path``; the export stored before is no longer read."""
    # A file with line breaks inside texts is read by one task, so files are kept short.
    return store.write_table(table.select(*FEATURE_TABLE_SCHEMA.fieldNames()), path, "csv", maxRecordsPerFile=1_000_000, **CSV)


def read_exported_features(spark: SparkSession, path: str) -> DataFrame:
    """The newest CSV export; empty fields are NULL and quoted empty ones are empty texts."""
    return store.read_table(spark, path, FEATURE_TABLE_SCHEMA, "csv", multiLine=True, nullValue="\0", mode="FAILFAST", **CSV)


def export_features_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export the feature table as CSV for tools outside Spark, and read it back."""
    path = path or work_path(spark, "feature-export")
    export_features(candle_feature_table(spark, folder), path)
    return read_exported_features(spark, path)


def latest_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.latest_per_key(candle_feature_table(spark, folder))


# ----------------------------------------------------------------------------- rankings


def _latest_realized(bars: DataFrame) -> DataFrame:
    df = I.realized_volatility(I.log_return(bars), (5,))
    return df.select("coin", "date", "realized_vol_5d")


def most_volatile_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Every coin at its latest bar, ranked by 5-bar realized volatility (nulls last, then coin)."""
    latest = ranking.latest_per_key(_latest_realized(_bars(spark, folder)))
    order = [F.col("realized_vol_5d").desc_nulls_last(), F.col("coin").asc()]
    return ranking.global_row_number(latest, order).select("coin", "date", "realized_vol_5d", "rank")


def backfill_latest_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """For every day of the span, the ranking of all coins at their latest bar up to that day.

    Each bar is the latest of its coin from its own date until the day before
    the coin's next bar (or the last day of the span), so it is expanded over
    that date range only: the output is built without pairing days and coins.
    """
    realized = _latest_realized(_bars(spark, folder))
    last_day = realized.agg(F.max("date")).first()[0]
    if last_day is None:
        return spark.createDataFrame([], "as_of date, coin string, date date, realized_vol_5d double, rank int")
    w = I._w()
    until = F.coalesce(F.date_sub(F.lead("date").over(w), 1), F.lit(last_day))
    spans = realized.withColumn("_until", until)
    days = spans.withColumn("as_of", F.explode(F.sequence("date", "_until", F.expr("interval 1 day"))))
    order = [F.col("realized_vol_5d").desc_nulls_last(), F.col("coin").asc()]
    ranked = ranking.rank_within(days, ["as_of"], order)
    return ranked.select("as_of", "coin", "date", "realized_vol_5d", F.col("rank").cast("int"))

