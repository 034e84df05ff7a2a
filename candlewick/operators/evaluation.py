"""Model evaluation on prediction and importance tables: metrics, ROC AUC, importances.

Everything is grouped by caller-given keys (for stored runs: ``run_id`` and
``fold``), so many runs are evaluated in one pass.  ROC AUC is exact: scores
are first reduced to per-value class counts, so the window that accumulates
negatives runs over distinct scores, not over rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["accuracy", "precision", "recall", "f1"]


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(preds: DataFrame, by: list[str], target: str = "target",
                           prediction: str = "prediction") -> DataFrame:
    """Rows, accuracy and positive-class precision, recall and F1 per group."""
    t, p = F.col(target), F.col(prediction)
    counts = preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((t == 1) & (p == 1)).alias("_tp"),
        F.count_if((t == 0) & (p == 1)).alias("_fp"),
        F.count_if((t == 0) & (p == 0)).alias("_tn"),
        F.count_if((t == 1) & (p == 0)).alias("_fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("_tp", "_fp", "_tn", "_fn"))
    prec, rec = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    out = counts.select(
        *by, "rows",
        _ratio(tp + tn, F.col("rows")).alias("accuracy"),
        prec.alias("precision"),
        rec.alias("recall"),
    )
    return out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall")))


def roc_auc(preds: DataFrame, by: list[str], target: str = "target", score: str = "probability") -> DataFrame:
    """Exact ROC AUC per group, tied scores counting one half; NULL without both classes.

    AUC = sum over score values v of pos(v) * (neg(< v) + neg(v) / 2), over P * N.
    """
    per_value = preds.groupBy(*by, score).agg(
        F.count_if(F.col(target) == 1).alias("_pos"),
        F.count_if(F.col(target) == 0).alias("_neg"),
    )
    below = Window.partitionBy(*by).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    per_value = per_value.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    agg = per_value.groupBy(*by).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_wins"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")).cast("double"))
    return agg.select(*by, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                      auc.alias("roc_auc"))


def fold_metrics(preds: DataFrame, run: str = "run_id", fold: str = "fold") -> DataFrame:
    """The five metrics per run and fold."""
    m = classification_metrics(preds, [run, fold])
    a = roc_auc(preds, [run, fold]).select(run, fold, "roc_auc")
    return m.join(a, [run, fold], "inner")


def mean_cv_metrics(preds: DataFrame, run: str = "run_id", fold: str = "fold") -> DataFrame:
    """Unweighted means over each run's folds; ROC AUC averages the folds that have one."""
    per_fold = fold_metrics(preds, run, fold)
    return per_fold.groupBy(run).agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        *[F.avg(m).alias(f"mean_{m}") for m in METRICS],
        F.avg("roc_auc").alias("mean_roc_auc"),
    )


def mean_feature_importance(imp: DataFrame, run: str = "run_id") -> DataFrame:
    """Each feature's importance averaged over the folds of its run where it appears."""
    return imp.groupBy(run, "feature").agg(
        F.min("feature_pos").cast("int").alias("feature_pos"),
        F.avg("importance").alias("importance"),
    )


def rank_importances(mean_imp: DataFrame, run: str = "run_id") -> DataFrame:
    """Rank 1.. per run: importance descending, ties by feature-list position."""
    w = Window.partitionBy(run).orderBy(F.col("importance").desc(), F.col("feature_pos").asc())
    return mean_imp.withColumn("rank", F.row_number().over(w))


def select_features(ranked: DataFrame, run: str = "run_id", fallback: int = 5) -> DataFrame:
    """Features strictly above the run's mean importance, else the first ``fallback`` by rank."""
    whole = Window.partitionBy(run)
    out = ranked.withColumn("_mean", F.avg("importance").over(whole))
    out = out.withColumn("_above", F.count_if(F.col("importance") > F.col("_mean")).over(whole))
    above = (F.col("_above") > 0) & (F.col("importance") > F.col("_mean"))
    fall = (F.col("_above") == 0) & (F.col("rank") <= fallback)
    return (
        out.filter(above | fall)
        .withColumn("rule", F.when(F.col("_above") > 0, "above_mean").otherwise("top_fallback"))
        .drop("_mean", "_above")
    )


def importance_shares(ranked: DataFrame, run: str = "run_id", top: int = 7,
                      other_label: str = "Other Features") -> DataFrame:
    """The top features plus one remainder row, with percentage shares of the run's total."""
    labelled = ranked.select(
        run,
        F.least(F.col("rank"), F.lit(top + 1)).alias("position"),
        F.when(F.col("rank") <= top, F.col("feature")).otherwise(F.lit(other_label)).alias("label"),
        "importance",
    )
    grouped = labelled.groupBy(run, "position", "label").agg(F.sum("importance").alias("importance"))
    total = F.sum("importance").over(Window.partitionBy(run))
    return grouped.select(
        run, F.col("position").cast("int"), "label", "importance",
        (F.try_divide(F.col("importance"), F.when(total != 0, total)) * 100.0).alias("share_pct"),
    )
