"""Jobs that hold stored scores against the market and their models: each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import calibration, drift, score_inputs
from candlewick.operators import indicators as I
from candlewick.operators import bars, labels
from candlewick.operators import reports as R
from candlewick.plans import candle_jobs
from candlewick.session import work_path
from candlewick.sources import store, tables


def _scores(spark: SparkSession, folder: str, *values: str) -> DataFrame:
    return R.current_scores(tables.score_log(spark, folder), values=values)


def prediction_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per scoring day, how the stored predictions compare with what the market then did."""
    ranges = I.next_volatility(I.range_volatility(bars.daily_bars(tables.candles(spark, folder))))
    labelled = labels.volatility_target(labels.volatility_deciles(ranges))
    outcome = F.when(F.col("next_volatility").isNotNull(), F.col("target")).alias("outcome")
    outcomes = labelled.select("coin", F.col("date").alias("bar_date"), outcome)
    scored = _scores(spark, folder, "probability", "bar_date").join(outcomes, ["coin", "bar_date"], "left")
    # Four aggregates read the scores with their outcomes; stored, the candles are read once.
    path = work_path(spark, "scored-outcomes")
    store.write_table(scored, path)
    return R.prediction_outcomes(store.read_table(spark, path, scored.schema))


def model_drift_report(spark: SparkSession, folder: str, limit: float = 1.0) -> DataFrame:
    """Per current score, how far the coin's features sit from its model's training means."""
    scores = _scores(spark, folder, "model_run", "bar_date")
    scored = drift.latest_features(scores, candle_jobs.candle_feature_table(spark, folder))
    return drift.feature_drift(scored, tables.read_table(spark, folder, "scaler_stats"), limit)


def calibrated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Current scores turned into chances by the test-fold predictions of the model that made them."""
    curves = calibration.calibration_curves(tables.cv_predictions(spark, folder))
    scores = _scores(spark, folder, "model_run", "probability")
    return calibration.calibrate(scores, curves).select("run_date", "coin", "model_run", "probability", "calibrated")


def score_input_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per current score, its daily bar as known when scoring ran and as known now."""
    return score_inputs.score_input_audit(_scores(spark, folder, "bar_date", "scored_at"), tables.candles(spark, folder))
