"""Fixed names and schemas shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 model features, in feature-table order.
FEATURES = [
    "return_pct", "ret_std_3d", "ma_5d", "ma_10d", "rsi_14d",
    "volatility_1d", "volatility_3d", "volatility_7d", "bb_width", "bb_pos",
    "mom_5d", "mom_10d", "macd", "macd_signal", "macd_diff",
    "realized_vol_5d", "realized_vol_10d", "realized_vol_30d",
    "ewm_vol_5d", "ewm_vol_10d", "ewm_vol_30d", "vol_of_vol_10d", "parkinson_vol",
]

# Volatility-type features whose gaps are filled with the median over all coins.
MEDIAN_FILLED = [
    "ret_std_3d", "volatility_3d", "volatility_7d", "bb_width",
    "realized_vol_5d", "realized_vol_10d", "realized_vol_30d",
    "ewm_vol_5d", "ewm_vol_10d", "ewm_vol_30d", "vol_of_vol_10d", "parkinson_vol",
]

# Fixed fills for the remaining gaps: neutral RSI, mid-band position, no momentum or MACD.
DEFAULT_FILLS = {
    "rsi_14d": 50.0, "bb_pos": 0.5,
    "mom_5d": 0.0, "mom_10d": 0.0,
    "macd": 0.0, "macd_signal": 0.0, "macd_diff": 0.0,
}

FEATURE_TABLE_COLUMNS = ["coin", "date", *FEATURES, "target"]

FEATURE_TABLE_SCHEMA = T.StructType(
    [T.StructField("coin", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField("target", T.IntegerType())]
)

INDICATOR_SCHEMA = T.StructType(FEATURE_TABLE_SCHEMA.fields[:-1])

CANDLE_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])
CANDLE_COLUMNS = [f.name for f in CANDLE_SCHEMA.fields]
PRICES = ["open", "high", "low", "close"]

ASSET_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("quote_currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("in_universe", T.BooleanType()),
    T.StructField("lookback_days", T.IntegerType()),
])

SNAPSHOT_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

CV_PREDICTION_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("coin", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
])

FOLD_IMPORTANCE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("feature_pos", T.IntegerType()),
    T.StructField("importance", T.DoubleType()),
])

SCORE_LOG_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("coin", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("model_run", T.LongType()),
    T.StructField("scored_at", T.TimestampType()),
])

CANDLE_VOLUME_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("volume", T.DoubleType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("prediction_date", T.StringType()),
    T.StructField("most_volatile_coin", T.StringType()),
    T.StructField("predictions", T.ArrayType(T.StructType([
        T.StructField("coin", T.StringType()),
        T.StructField("volatility_probability", T.DoubleType()),
    ]))),
    T.StructField("confidence_stats", T.StructType([
        T.StructField("mean", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
    ])),
    T.StructField("model_type", T.StringType()),
])

TABLE_SCHEMAS = {
    "candles": CANDLE_SCHEMA,
    "assets": ASSET_SCHEMA,
    "snapshot_files": SNAPSHOT_FILE_SCHEMA,
    "cv_predictions": CV_PREDICTION_SCHEMA,
    "fold_importances": FOLD_IMPORTANCE_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "candle_volumes": CANDLE_VOLUME_SCHEMA,
}
