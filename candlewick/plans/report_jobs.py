"""Jobs over stored training runs and stored scores: each takes ``(spark, folder)``.

Stored runs are ``cv_predictions`` (test-fold predictions) and
``fold_importances``; stored scores are ``score_log``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators import evaluation as E
from candlewick.operators import reports as R
from candlewick.schema import REPORT_SCHEMA
from candlewick.session import work_path
from candlewick.sources import store, tables

# ----------------------------------------------------------------------------- stored training runs


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return E.classification_metrics(tables.cv_predictions(spark, folder), ["run_id", "fold"])


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return E.roc_auc(tables.cv_predictions(spark, folder), ["run_id", "fold"])


def mean_cv_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return E.mean_cv_metrics(tables.cv_predictions(spark, folder))


def mean_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return E.mean_feature_importance(tables.fold_importances(spark, folder))


def _ranked(spark: SparkSession, folder: str) -> DataFrame:
    return E.rank_importances(E.mean_feature_importance(tables.fold_importances(spark, folder)))


def rank_importances(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked(spark, folder).select("run_id", F.col("rank").cast("int"), "feature", "importance")


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    return E.select_features(_ranked(spark, folder)).select("run_id", "feature", "importance", "rule")


def importance_shares(spark: SparkSession, folder: str) -> DataFrame:
    return E.importance_shares(_ranked(spark, folder))


RUN_REPORT_SCHEMA = T.StructType([
    T.StructField("mean_accuracy", T.DoubleType()),
    T.StructField("mean_precision", T.DoubleType()),
    T.StructField("mean_recall", T.DoubleType()),
    T.StructField("mean_f1", T.DoubleType()),
    T.StructField("mean_roc_auc", T.DoubleType()),
    T.StructField("importances", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("importance_order", T.ArrayType(T.StringType())),
    T.StructField("selected", T.ArrayType(T.StringType())),
    T.StructField("run_id", T.LongType()),
])


def run_reports(preds: DataFrame, imp: DataFrame) -> DataFrame:
    """One row per run: mean fold metrics, importances in rank order and selected features."""
    metrics = E.mean_cv_metrics(preds).drop("folds")
    ranked = E.rank_importances(E.mean_feature_importance(imp))
    chosen = E.select_features(ranked).select("run_id", "feature", F.lit(True).alias("_sel"))
    ranked = ranked.join(chosen, ["run_id", "feature"], "left")
    entry = F.struct("rank", "feature", "importance", F.coalesce("_sel", F.lit(False)).alias("sel"))
    lists = ranked.groupBy("run_id").agg(F.sort_array(F.collect_list(entry)).alias("_e"))
    lists = lists.select(
        "run_id",
        F.transform("_e", lambda e: F.struct(e["feature"].alias("feature"),
                                             e["importance"].alias("importance"))).alias("importances"),
        F.transform(F.filter("_e", lambda e: e["sel"]), lambda e: e["feature"]).alias("selected"),
    )
    runs = preds.select("run_id").union(imp.select("run_id")).distinct()
    out = runs.join(metrics, "run_id", "left").join(lists, "run_id", "left")
    empty_imp = F.array().cast("array<struct<feature:string,importance:double>>")
    return out.select(
        "run_id", "mean_accuracy", "mean_precision", "mean_recall", "mean_f1", "mean_roc_auc",
        F.coalesce("importances", empty_imp).alias("importances"),
        F.coalesce("selected", F.array().cast("array<string>")).alias("selected"),
    )


def write_run_reports(reports: DataFrame, path: str) -> str:
    """One JSON document per run; importances are stored as a name to value object."""
    doc = reports.select(
        "mean_accuracy", "mean_precision", "mean_recall", "mean_f1", "mean_roc_auc",
        F.map_from_entries(F.transform("importances", lambda e: F.struct(e["feature"], e["importance"])))
        .alias("importances"),
        F.transform("importances", lambda e: e["feature"]).alias("importance_order"),
        "selected", "run_id",
    )
    return store.write_partitions(doc.repartition("run_id"), path, ["run_id"], fmt="json")


def read_run_reports(spark: SparkSession, path: str) -> DataFrame:
    """Stored run reports; the importance lookup is turned back into the ranked list."""
    docs = store.read_partitions(spark, path, RUN_REPORT_SCHEMA, ["run_id"], fmt="json")
    ranked = F.transform("importance_order", lambda f: F.struct(f.alias("feature"),
                                                                 F.col("importances")[f].alias("importance")))
    return docs.select(
        "run_id", "mean_accuracy", "mean_precision", "mean_recall", "mean_f1", "mean_roc_auc",
        ranked.alias("importances"), "selected",
    )


def training_run_report(spark: SparkSession, folder: str) -> DataFrame:
    reports = run_reports(tables.cv_predictions(spark, folder), tables.fold_importances(spark, folder))
    path = work_path(spark, "run-reports")
    write_run_reports(reports, path)
    return read_run_reports(spark, path)


# ----------------------------------------------------------------------------- stored scores


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return R.current_scores(tables.score_log(spark, folder))


def confidence_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.confidence_stats(_scores(spark, folder))


def rank_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return R.rank_predictions(_scores(spark, folder)).withColumn("rank", F.col("rank").cast("int"))


def most_volatile_asset(spark: SparkSession, folder: str) -> DataFrame:
    return R.most_volatile_asset(_scores(spark, folder))


def prediction_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.prediction_report(_scores(spark, folder))


def write_reports(reports: DataFrame, path: str) -> str:
    """Store each report as one JSON document under its date; a rewrite replaces only its dates."""
    return store.write_partitions(reports.repartition("prediction_date"), path, ["prediction_date"], fmt="json")


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    fields = [f for f in REPORT_SCHEMA.fields if f.name != "prediction_date"]
    schema = T.StructType(fields + [REPORT_SCHEMA["prediction_date"]])
    return store.read_partitions(spark, path, schema, ["prediction_date"], fmt="json").select(
        *REPORT_SCHEMA.fieldNames()
    )


def write_prediction_reports(spark: SparkSession, folder: str) -> DataFrame:
    path = work_path(spark, "prediction-reports")
    write_reports(prediction_report(spark, folder), path)
    return read_reports(spark, path)


def serve_latest_prediction(spark: SparkSession, folder: str, today: dt.date | None = None) -> DataFrame:
    """The stored report of ``today`` (default: the current UTC date), else the newest one."""
    today = today or dt.datetime.now(dt.timezone.utc).date()
    path = work_path(spark, "served-reports")
    write_reports(prediction_report(spark, folder), path)
    served = R.latest_report(read_reports(spark, path), today.isoformat())
    return served.select("prediction_date", "most_volatile_coin", "predictions")
