"""The training job and the scoring job.

Training: prune and check the feature table, scale, weigh classes, random
search over time-ordered folds, out-of-fold evaluation, feature selection,
final refit, and a saved bundle with its reports.  Scoring: each coin's latest
row, aligned to the training columns, scaled with the stored statistics and
scored by the saved model, then summarized in a dated report.

The reported metrics describe the all-feature model on the tuning folds, not
the final refit on the selected features.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.operators import evaluation as E
from candlewick.operators import model as M
from candlewick.operators import ranking, reports
from candlewick.operators import training as TR
from candlewick.schema import FEATURES


@dataclass(frozen=True)
class TuningConfig:
    """Which settings are tried.

    ``settings`` are fitted exactly as given; without them, settings are drawn
    from the full grid by the search-size rule.  ``parallel`` fits are submitted
    at once.
    """

    settings: tuple[M.Params, ...] | None = None
    parallel: int = 4
    order: str = "date"


FULL = TuningConfig()


@dataclass
class TuningRun:
    """Everything one training run produces."""

    checks: list[tuple[str, str, bool]]
    training: TR.TrainingSet
    varying: list[str]
    scaler: TR.Scaler
    scaled: DataFrame
    folds: DataFrame
    k: int
    balance: dict
    trials: list[tuple[M.Params, float]]
    best: int
    cv_predictions: DataFrame
    importances: DataFrame
    selected: list[str]
    bundle: M.Bundle


def readiness(table: DataFrame) -> tuple[list[tuple[str, str, bool]], TR.TrainingSet, list[str]]:
    ts = TR.training_set(table)
    varying = TR.varying_features(ts) if ts.features else []
    complete = ts.rows.count()
    checks = TR.readiness_checks(ts.table_rows, ts.label_kept, ts.features, ts.numeric_features, complete, varying)
    return checks, ts, varying


def _select(importances: DataFrame) -> list[str]:
    mean = E.mean_feature_importance(importances.withColumn("run_id", F.lit(0)))
    chosen = E.select_features(E.rank_importances(mean)).orderBy("rank").collect()
    return [r["feature"] for r in chosen]


def tune_and_train(table: DataFrame, config: TuningConfig = FULL) -> TuningRun:
    """Run the whole training job on a feature table; stops when an error check fails."""
    spark = table.sparkSession
    checks, ts, varying = readiness(table)
    TR.require_ready(checks)
    scaler = TR.fit_scaler(ts.rows, varying)
    # Each row is kept once, with its position in time; a fold is a range of positions.
    scaled, n_units = TR.unit_positions(scaler.apply(ts.rows.select("coin", "date", "target", *varying)), config.order)
    scaled = scaled.persist(StorageLevel.MEMORY_AND_DISK)
    n_rows = scaled.count()
    balance = TR.class_balance(ts.rows).first().asDict()
    folds = TR.assign_folds(scaled, n_units).select("fold", "coin", "date", "role")
    k = TR.fold_sizes(n_units)[0]
    settings = list(config.settings or M.draw_settings(balance["candidate_weights"], M.search_size(n_rows, k)))

    sets = TR.fold_rows(scaled, n_units)

    def score(p: M.Params) -> float:
        return M.mean_f1(M.fold_predictions(sets, varying, p)[0])

    from concurrent.futures import ThreadPoolExecutor
    scores = [0.0]
    if len(settings) > 1:
        with ThreadPoolExecutor(max_workers=max(1, config.parallel)) as pool:
            scores = list(pool.map(score, settings))
    best = M.best_of(list(zip(settings, scores)))
    chosen = settings[best]
    cv_preds, models = M.fold_predictions(sets, varying, chosen, M.fits_at_once(n_rows, k))
    if len(settings) == 1:
        scores = [M.mean_f1(cv_preds)]
    trials = list(zip(settings, scores))
    imp_rows = M.fold_importances(models, varying)
    importances = spark.createDataFrame(imp_rows, "fold int, feature string, feature_pos int, importance double")
    selected = _select(importances) or list(varying)
    final = M.fit(scaled, selected, chosen)
    bundle = M.Bundle(final, scaler, selected, chosen)
    return TuningRun(checks, ts, varying, scaler, scaled, folds, k, balance, trials, best,
                     cv_preds, importances, selected, bundle)


def trials_frame(spark: SparkSession, run: TuningRun) -> DataFrame:
    """One row per drawn setting with its values, mean F1 and the best flag."""
    rows = [(i + 1, p.n_estimators, p.max_depth, float(p.learning_rate), p.min_child_weight, float(p.gamma),
             float(p.subsample), float(p.colsample_bytree), float(p.scale_pos_weight), float(s), i == run.best)
            for i, (p, s) in enumerate(run.trials)]
    return spark.createDataFrame(rows, (
        "setting int, n_estimators int, max_depth int, learning_rate double, min_child_weight int, gamma double, "
        "subsample double, colsample_bytree double, scale_pos_weight double, mean_f1 double, best boolean"))


def cv_predictions_frame(run: TuningRun) -> DataFrame:
    return run.cv_predictions.select(
        F.col("fold").cast("int"), "coin", "date", "target", "prediction", "probability"
    )


def scaling_record(spark: SparkSession, run: TuningRun) -> DataFrame:
    rows = [(f, i, m, s, f in run.selected)
            for i, (f, m, s) in enumerate(zip(run.scaler.features, run.scaler.means, run.scaler.stds))]
    return spark.createDataFrame(rows, "feature string, position int, mean double, std double, selected boolean")


def run_summary(spark: SparkSession, run: TuningRun) -> DataFrame:
    """One row describing the run: mean fold metrics, best setting and selected features."""
    metrics = E.mean_cv_metrics(run.cv_predictions.withColumn("run_id", F.lit(0)))
    p = run.bundle.params
    best = spark.createDataFrame(
        [(0, p.n_estimators, p.max_depth, float(p.learning_rate), p.min_child_weight, float(p.gamma),
          float(p.subsample), float(p.colsample_bytree), float(p.scale_pos_weight), run.selected)],
        "run_id int, n_estimators int, max_depth int, learning_rate double, min_child_weight int, gamma double, "
        "subsample double, colsample_bytree double, scale_pos_weight double, selected array<string>")
    return metrics.withColumn("run_id", F.col("run_id").cast("int")).join(best, "run_id").drop("run_id")


def write_training_reports(spark: SparkSession, run: TuningRun, path: str) -> None:
    """Best setting (one-row record), mean metrics and importances as JSON documents."""
    from candlewick.sources import store
    store.write_table(trials_frame(spark, run).filter("best").drop("setting", "mean_f1", "best").coalesce(1),
                      f"{path}/best-params", fmt="json")
    store.write_table(run_summary(spark, run).coalesce(1), f"{path}/metrics", fmt="json")
    store.write_table(run.importances, f"{path}/fold-importances")
    mean_imp = E.rank_importances(E.mean_feature_importance(run.importances.withColumn("run_id", F.lit(0))))
    store.write_table(mean_imp.orderBy("rank").select("feature", "importance").coalesce(1),
                      f"{path}/importances", fmt="json")


def read_setting(spark: SparkSession, path: str) -> M.Params:
    """The best setting stored at ``path`` by a search."""
    from candlewick.sources import store
    schema = StructType.fromDDL("n_estimators int, max_depth int, learning_rate double, min_child_weight int, gamma double, "
                                "subsample double, colsample_bytree double, scale_pos_weight double")
    return M.Params(**store.read_table(spark, path, schema, fmt="json").first().asDict())


# ----------------------------------------------------------------------------- scoring


def latest_rows(table: DataFrame) -> DataFrame:
    return ranking.latest_per_key(table)


def score_latest(table: DataFrame, bundle: M.Bundle) -> DataFrame:
    """coin, date and probability of a volatile next day for each coin's latest row."""
    aligned = TR.aligned_wide(latest_rows(table), bundle.scaler.features)
    return bundle.score(aligned)


def report_for(scores: DataFrame, as_of: dt.date) -> DataFrame:
    """The dated report of one scoring run; no rows when there are no scores."""
    day = scores.withColumn("run_date", F.lit(as_of)).withColumnRenamed("prob_volatility_next_day", "probability")
    return reports.prediction_report(day, model_type=M.LEARNER)


def align_features(table: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    return TR.align_to(latest_rows(table), cols)
