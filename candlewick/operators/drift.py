"""How far current features have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.schema import FEATURES


def latest_features(scores: DataFrame, table: DataFrame) -> DataFrame:
    """Each score with its coin's newest feature row up to ``bar_date``, as ``feature_date`` and a map ``features``.

    Scores and feature rows share one window per coin, which holds a row per
    coin and day, so no pairs of dates are built.
    """
    values = F.create_map(*[part for f in FEATURES for part in (F.lit(f), F.col(f).cast("double"))])
    rows = table.select("coin", F.col("date").alias("_day"), F.struct("date", values.alias("features")).alias("_row"))
    marked = scores.withColumn("_day", F.col("bar_date")).withColumn("_scored", F.lit(True))
    both = marked.unionByName(rows, allowMissingColumns=True)
    # Rows of one day are peers in a range frame, so the order of scores and features within it does not matter.
    upto = Window.partitionBy("coin").orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_row", F.last("_row", ignorenulls=True).over(upto)).where("_scored")
    return found.select(*scores.columns, F.col("_row.date").alias("feature_date"), F.col("_row.features").alias("features"))


def feature_drift(scored: DataFrame, scaler_stats: DataFrame, limit: float = 1.0) -> DataFrame:
    """Distance of every score's features from its model's training means, in training deviations.

    A missing value counts as 0, as it does in scoring.  ``model_drift`` is the
    mean distance over the coins that a model scored on a day; a model is stale
    above ``limit``.
    """
    finite = (F.abs("mean") < float("inf")) & (F.abs("std") < float("inf")) & (F.col("std") > 0)
    stats = scaler_stats.where(finite).groupBy(F.col("run_id").alias("model_run")).agg(
        F.collect_set(F.struct("feature_pos", "feature", "mean", "std")).alias("_stats"))
    z = F.expr("""transform(_stats, s -> named_struct(
        'z', abs((coalesce(try_element_at(features, s.feature), 0D) - s.mean) / s.std),
        'order', -s.feature_pos, 'feature', s.feature))""")
    out = scored.join(stats, "model_run", "left").withColumn("_z", F.when(F.col("features").isNotNull(), z))
    out = out.select(
        "run_date", "coin", "model_run", "feature_date",
        F.expr("aggregate(_z, 0D, (total, s) -> total + s.z) / size(_z)").alias("mean_abs_z"),
        F.array_max("_z").alias("_worst"),
    )
    drift = F.avg("mean_abs_z").over(Window.partitionBy("run_date", "model_run"))
    return out.select(
        "run_date", "coin", "model_run", "feature_date", "mean_abs_z", F.col("_worst.z").alias("max_abs_z"),
        F.col("_worst.feature").alias("worst_feature"), drift.alias("model_drift"), (drift > limit).alias("stale"),
    )
