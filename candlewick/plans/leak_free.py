"""Fold-by-fold evaluation in which nothing is learned from a test period.

The usual evaluation labels, fills and scales all rows before it splits them, so
its test rows have shaped what the model sees.  Here each fold fits its decile
edges, medians, scaling and model on the rows that were known before its first
test date, and applies them to its test rows.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import cleaning, indicators, labels
from candlewick.operators import evaluation as E
from candlewick.operators import model as M
from candlewick.operators import training as TR
from candlewick.schema import FEATURES
from candlewick.sources import store

OUTPUT = ["fold", "coin", "date", "target", "prediction", "probability"]
OUTPUT_SCHEMA = "fold int, coin string, date date, target int, prediction int, probability double"


def unfilled_rows(bars: DataFrame) -> DataFrame:
    """Rows after warm-up with unfilled indicators, next_volatility and the next bar's date.

    These are the training rows too: filling leaves no gap in any feature.
    """
    next_date = F.lead("date").over(Window.partitionBy("coin").orderBy("date")).alias("next_date")
    return cleaning.drop_warmup(indicators.add_indicators(bars).select("coin", "date", *FEATURES, "next_volatility", next_date))


def label_by_past(rows: DataFrame, start: dt.date, min_bucket: int = 8) -> DataFrame:
    """Adds ``learned`` (known before ``start``) and ``target`` from the decile edges of learned rows alone.

    ``target`` is NULL without a next volatility, or when the coin has fewer than two edges.
    """
    learned = F.col("next_volatility").isNotNull() & F.coalesce(F.col("next_date") < F.lit(start), F.lit(False))
    marked = rows.withColumn("learned", learned).withColumn("_cw_past", F.when(F.col("learned"), F.col("next_volatility")))
    bucket = labels.bucket_of(F.col("next_volatility"), F.col("_cw_edges"))
    edged = labels.decile_edges(marked, "_cw_past")
    return edged.withColumn("target", (bucket >= min_bucket).cast("int")).drop("_cw_past", "_cw_edges")


@dataclass
class FoldFit:
    """What one fold learned from the rows before its test period."""

    medians: dict[str, float | None]
    scaler: TR.Scaler
    model: object

    def prepare(self, rows: DataFrame) -> DataFrame:
        return self.scaler.apply(cleaning.impute_defaults(cleaning.fill_with(rows, self.medians)))

    def predict(self, rows: DataFrame) -> DataFrame:
        return M.predict(self.model, self.prepare(rows), self.scaler.features)


def fit_fold(learned: DataFrame, params: M.Params) -> FoldFit:
    """Medians, scaling and model from ``learned`` only; a row without a label counts as calm."""
    medians = {r["feature"]: r["median"] for r in cleaning.column_medians(learned).collect()}
    filled = cleaning.impute_defaults(cleaning.fill_with(learned, medians)).fillna(0, ["target"])
    varying = TR.varying_features(TR.TrainingSet(filled, FEATURES))
    if not varying:
        raise TR.NotReadyForTraining("no feature varies before the fold's test period")
    scaler = TR.fit_scaler(filled, varying)
    scaled = scaler.apply(filled.select("coin", "date", "target", *varying)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return FoldFit(medians, scaler, M.fit(scaled, varying, params))
    finally:
        scaled.unpersist()


def evaluate(bars: DataFrame, path: str, params: M.Params, parallel: int | None = None) -> DataFrame:
    """Predictions for every fold's test rows; they and each fold's metrics are stored under ``path``.

    A fold in which no coin has two edges yet yields no rows.  Folds are fitted
    ``parallel`` at a time: by default all together, or one by one when each fills the cluster.
    """
    spark = bars.sparkSession
    unfilled = unfilled_rows(bars)
    # Every fold reads these rows several times; stored, the indicators are computed once.
    store.write_table(unfilled, f"{path}/rows")
    positioned, n = TR.unit_positions(store.read_table(spark, f"{path}/rows", unfilled.schema))
    bounds = TR.fold_bounds(n)
    starts = {r["_pos"]: r["date"] for r in positioned.filter(F.col("_pos").isin([s for _, s, _ in bounds]))
              .select("_pos", "date").distinct().collect()}

    def predictions(bound: tuple[int, int, int]) -> DataFrame | None:
        fold, start, end = bound
        rows = label_by_past(positioned.filter(F.col("_pos") < end), starts[start])
        tested = rows.filter((F.col("_pos") >= start) & F.col("target").isNotNull())
        if tested.isEmpty():
            return None
        return fit_fold(rows.filter("learned"), params).predict(tested).withColumn("fold", F.lit(fold)).select(*OUTPUT)

    parallel = parallel or M.fits_at_once(positioned.count(), len(bounds))
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        found = [p for p in pool.map(predictions, bounds) if p is not None]
    scored = reduce(DataFrame.unionByName, found, spark.createDataFrame([], OUTPUT_SCHEMA))
    store.write_table(scored, f"{path}/predictions")
    out = store.read_table(spark, f"{path}/predictions", scored.schema)
    metrics = E.classification_metrics(out, ["fold"]).join(E.roc_auc(out, ["fold"]), "fold")
    store.write_table(metrics.coalesce(1), f"{path}/metrics", fmt="json")
    return out
