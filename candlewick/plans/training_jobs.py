"""Training and scoring jobs over a data folder: each takes ``(spark, folder)``.

They build the candle feature table, then prepare, train, save and score.  Jobs
that need a training run take one as ``run``, and ``score_latest`` and
``predict_and_report`` take the path of a saved model; without them they train
first, with ``SETTING``.  Only ``random_search`` searches the whole grid, which
takes about an hour on one machine.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from candlewick.functions.columns import MIN_MS_TIMESTAMP, ms_to_date
from candlewick.operators import bars as B
from candlewick.operators import model as M
from candlewick.operators import training as TR
from candlewick.plans import candle_jobs, features, leak_free, report_jobs, snapshot_jobs
from candlewick.plans import training as T
from candlewick.session import work_path
from candlewick.sources import store, tables

#: The setting of the jobs that do not search: the smallest trees of the search grid.
SETTING = M.Params(n_estimators=50, max_depth=3, learning_rate=0.1)
STATED = T.TuningConfig(settings=(SETTING,))
AS_OF_DATE = dt.date(2026, 7, 1)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return candle_jobs.candle_feature_table(spark, folder)


def trained(spark: SparkSession, folder: str, config: T.TuningConfig = STATED) -> T.TuningRun:
    """A training run on the feature table of a folder."""
    return T.tune_and_train(feature_table(spark, folder), config)


# ----------------------------------------------------------------------------- preparation


def prune_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    return TR.null_shares(feature_table(spark, folder))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return TR.as_feature_map(TR.training_set(feature_table(spark, folder)))


def prune_constant_features(spark: SparkSession, folder: str) -> DataFrame:
    return TR.feature_ranges(TR.training_set(feature_table(spark, folder)))


def training_readiness(spark: SparkSession, folder: str) -> DataFrame:
    checks, _, _ = T.readiness(feature_table(spark, folder))
    return spark.createDataFrame(checks, "check string, severity string, passed boolean")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return TR.class_balance(TR.training_set(feature_table(spark, folder)).rows)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    ts = TR.training_set(feature_table(spark, folder))
    varying = TR.varying_features(ts)
    scaler = TR.fit_scaler(ts.rows, varying)
    statistics = list(zip(scaler.features, scaler.means, scaler.stds))
    store.write_table(spark.createDataFrame(statistics, "feature string, mean double, std double"), work_path(spark, "scaler"))
    return TR.standardized_long(ts.rows, scaler)


def time_series_folds(spark: SparkSession, folder: str, order: str = "date") -> DataFrame:
    rows = TR.training_set(feature_table(spark, folder)).rows.select("coin", "date")
    positioned, n = TR.unit_positions(rows, order)
    return TR.assign_folds(positioned, n).select("fold", "coin", "date", "role")


def align_features(spark: SparkSession, folder: str) -> DataFrame:
    return T.align_features(feature_table(spark, folder))


# ----------------------------------------------------------------------------- learning


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample probabilities of one fit with the default setting on the standardized rows."""
    ts = TR.training_set(feature_table(spark, folder))
    varying = TR.varying_features(ts)
    scaled = TR.fit_scaler(ts.rows, varying).apply(ts.rows).persist(StorageLevel.MEMORY_AND_DISK)
    p = M.Params()
    model = M.fit(scaled, varying, p)
    return M.predict(model, scaled, varying).select("coin", "date", "target", "probability")


def random_search(spark: SparkSession, folder: str, config: T.TuningConfig = T.FULL) -> DataFrame:
    """Drawn settings with their mean fold F1; the best is also stored as a one-row record."""
    trials = T.trials_frame(spark, trained(spark, folder, config))
    store.write_table(trials.filter("best").drop("setting", "mean_f1", "best"), work_path(spark, "best-params"), fmt="json")
    return trials


def cross_val_predict(spark: SparkSession, folder: str, run: T.TuningRun | None = None) -> DataFrame:
    """Predictions for every fold's test rows; each fold's importances are stored."""
    run = run or trained(spark, folder)
    store.write_table(run.importances, work_path(spark, "fold-importances"))
    return T.cv_predictions_frame(run)


def leak_free_evaluation(spark: SparkSession, folder: str, path: str | None = None, params: M.Params = M.Params()) -> DataFrame:
    """Predictions for every fold's test rows by a model that learned nothing from its test period.

    They are stored under ``path`` with the metrics of each fold.
    """
    return leak_free.evaluate(B.daily_bars(tables.candles(spark, folder)), path or work_path(spark, "leak-free"), params)


def fit_final_model(spark: SparkSession, folder: str, run: T.TuningRun | None = None) -> DataFrame:
    """The bundle's scaling record; the bundle itself is saved with it."""
    run = run or trained(spark, folder)
    M.save_bundle(run.bundle, work_path(spark, "model-bundle"))
    return T.scaling_record(spark, run)


def save_and_load_model(spark: SparkSession, folder: str, run: T.TuningRun | None = None) -> DataFrame:
    """Scores of each coin's latest row by the bundle before saving and after loading it back."""
    table = feature_table(spark, folder)
    run = run or T.tune_and_train(table, STATED)
    path = work_path(spark, "model-bundle")
    M.save_bundle(run.bundle, path)
    before = T.score_latest(table, run.bundle).withColumnRenamed("prob_volatility_next_day", "prob_before")
    after = T.score_latest(table, M.load_bundle(spark, path)).withColumnRenamed("prob_volatility_next_day", "prob_after")
    return before.join(after, ["coin", "date"]).select("coin", "date", "prob_before", "prob_after")


def score_latest(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Each coin's latest row scored by the model saved at ``model_path``; no rows without feature rows."""
    table = feature_table(spark, folder)
    if table.isEmpty():
        return spark.createDataFrame([], "coin string, date date, prob_volatility_next_day double")
    if model_path is None:
        model_path = work_path(spark, "model-bundle")
        M.save_bundle(T.tune_and_train(table, STATED).bundle, model_path)
    return T.score_latest(table, M.load_bundle(spark, model_path))


def predict_and_report(spark: SparkSession, folder: str, as_of: dt.date = AS_OF_DATE, model_path: str | None = None) -> DataFrame:
    """Score with the saved model and store that day's report under its date; no report without feature rows."""
    report = T.report_for(score_latest(spark, folder, model_path), as_of)
    if report.isEmpty():
        return report
    path = work_path(spark, "prediction-reports")
    report_jobs.write_reports(report, path)
    return report_jobs.read_reports(spark, path)


def tune_and_train(spark: SparkSession, folder: str, path: str | None = None, config: T.TuningConfig = STATED) -> DataFrame:
    """The training job end to end: its one-row summary; model and reports are saved under ``path``."""
    run = trained(spark, folder, config)
    path = path or work_path(spark, "training-run")
    M.save_bundle(run.bundle, f"{path}/bundle")
    T.write_training_reports(spark, run, f"{path}/reports")
    return T.run_summary(spark, run)


def retrain_from_stored_setting(spark: SparkSession, folder: str, setting_path: str | None = None,
                                model_path: str | None = None) -> DataFrame:
    """Evaluate, select features and refit with a stored setting, without a search.

    The setting comes from ``setting_path``, where a search stored its best one,
    or is the default one.  The model is saved at ``model_path``, from which
    ``score_latest`` can score; its fold metrics and importances are stored
    beside it.  Returns each fold's importances and whether the model uses the feature.
    """
    setting = T.read_setting(spark, setting_path) if setting_path else M.Params()
    run = trained(spark, folder, T.TuningConfig(settings=(setting,)))
    model_path = model_path or work_path(spark, "retrained-model")
    M.save_bundle(run.bundle, model_path)
    T.write_training_reports(spark, run, f"{model_path}-reports")
    return run.importances.withColumn("selected", F.col("feature").isin(run.selected))


def daily_volatility_run(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Land snapshots, build features, tune and train, score the latest day and store the report.

    Stages run in order and the first failure stops the run.  The report date
    defaults to the day after the newest snapshot date.
    """
    files = tables.snapshot_files(spark, folder)
    root = work_path(spark, "daily-run")
    snapshot_jobs.S.land_snapshots(files, f"{root}/raw")
    landed = snapshot_jobs.read_landed(spark, f"{root}/raw", snapshot_jobs.S.newest_date(files))
    batch = snapshot_jobs.snapshot_batch(landed.select("file_name", "body", "size_bytes", "landed_at"))
    table = snapshot_jobs.build_snapshot_feature_table(spark, files, f"{root}/features", batch)
    run = T.tune_and_train(table, STATED)
    M.save_bundle(run.bundle, f"{root}/bundle")
    T.write_training_reports(spark, run, f"{root}/reports")
    scores = T.score_latest(table, M.load_bundle(spark, f"{root}/bundle"))
    day = as_of or (batch.newest + dt.timedelta(days=1) if batch.newest else AS_OF_DATE)
    report = T.report_for(scores, day)
    report_jobs.write_reports(report, f"{root}/predictions")
    return report_jobs.read_reports(spark, f"{root}/predictions")



def replay_day(candles, day: dt.date, params: M.Params):
    """The report of ``day`` from candles that had arrived before it; None when training cannot run."""
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    arrived = candles.filter((F.col("ingested_at") < F.lit(start))
                             & (F.col("timestamp_ms") < int(start.timestamp() * 1000)))
    table = features.feature_table(B.daily_bars(arrived))
    checks, ts, varying = T.readiness(table)
    if any(sev == "error" and not ok for _, sev, ok in checks):
        return None
    scaler = TR.fit_scaler(ts.rows, varying)
    model = M.fit(scaler.apply(ts.rows), varying, params)
    scores = T.score_latest(table, M.Bundle(model, scaler, varying, params))
    return T.report_for(scores, day)


def backfill_reports(candles, path: str, params: M.Params = SETTING) -> list[dt.date]:
    """Replay the daily run for every day of the span and store each day's report.

    Each replayed day sees only candles that had arrived before it: its feature
    table, labels, medians, scaling and model come from that data alone.  Days
    whose data cannot be trained on yet get no report.  Returns the reported days.
    """
    span = candles.filter(F.col("timestamp_ms") >= MIN_MS_TIMESTAMP).agg(
        F.min(ms_to_date("timestamp_ms")), F.max(ms_to_date("timestamp_ms"))).first()
    if span[0] is None:
        return []
    done, day = [], span[0] + dt.timedelta(days=1)
    while day <= span[1] + dt.timedelta(days=1):
        report = replay_day(candles, day, params)
        if report is not None:
            report_jobs.write_reports(report, path)
            done.append(day)
        day += dt.timedelta(days=1)
    return done


def backfill_daily_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reports of the replayed days, one per day, each built only from data up to that day."""
    path = work_path(spark, "backfill-reports")
    backfill_reports(tables.candles(spark, folder), path)
    return report_jobs.read_reports(spark, path)
