"""Preparing the feature table for training: pruning, checks, class weights, scaling, folds.

Decisions that change the model's input schema (which columns are sparse or
constant) need one small aggregate each: a single row of per-column
statistics, read to the driver.  Row-level work stays in Spark.  Training
data is carried in a wide form (one column per kept feature) for MLlib; the
map form of ``training_rows`` is only its published view.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from candlewick.operators.ranking import global_row_number
from candlewick.operators.universe import join_dimension
from candlewick.schema import FEATURE_TABLE_COLUMNS, FEATURES

MAX_NULL_SHARE = 0.5


def null_shares(table: DataFrame, cols: list[str] = FEATURE_TABLE_COLUMNS) -> DataFrame:
    """column, null_share and kept for every column, from one aggregation over the table."""
    shares = table.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols])
    long = shares.unpivot([], cols, "column", "null_share")
    kept = F.coalesce((F.col("null_share") < 1.0) & (F.col("null_share") <= MAX_NULL_SHARE), F.lit(False))
    return long.select("column", "null_share", kept.alias("kept"))


@dataclass
class TrainingSet:
    """Rows complete in the kept features and the label, in wide form."""

    rows: DataFrame
    features: list[str]
    label_kept: bool = True
    table_rows: int = 0
    numeric_features: list[str] = field(default_factory=list)


def training_set(table: DataFrame, features: list[str] = FEATURES) -> TrainingSet:
    """Keep known, non-sparse feature columns and rows complete in them and in the label."""
    shares = {r["column"]: r["kept"] for r in null_shares(table, [c for c in table.columns]).collect()}
    present = [f for f in features if f in table.columns and shares.get(f, False)]
    numeric = [f for f in present if isinstance(table.schema[f].dataType, NumericType)]
    label_kept = "target" in table.columns and shares.get("target", False)
    cond = F.col("target").isNotNull() if "target" in table.columns else F.lit(False)
    for f in numeric:
        cond = cond & F.col(f).isNotNull()
    rows = table.filter(cond).select("coin", "date", F.col("target").cast("int").alias("target"),
                                     *[F.col(f).cast("double").alias(f) for f in numeric])
    n = table.count()
    return TrainingSet(rows, numeric, label_kept, n, numeric)


def as_feature_map(ts: TrainingSet) -> DataFrame:
    """coin, date, target and a feature name -> value map over the kept features."""
    pairs = []
    for f in ts.features:
        pairs += [F.lit(f), F.col(f)]
    fmap = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
    return ts.rows.select("coin", "date", "target", fmap.alias("features"))


def feature_ranges(ts: TrainingSet) -> DataFrame:
    """feature, min, max and kept (min differs from max) over the training rows."""
    if not ts.features:
        return ts.rows.sparkSession.createDataFrame([], "feature string, min double, max double, kept boolean")
    agg = ts.rows.agg(*[F.struct(F.min(f).alias("min"), F.max(f).alias("max")).alias(f) for f in ts.features])
    long = agg.unpivot([], ts.features, "feature", "r").filter(F.col("r.min").isNotNull())
    return long.select("feature", F.col("r.min").alias("min"), F.col("r.max").alias("max"),
                       (F.col("r.min") != F.col("r.max")).alias("kept"))


def varying_features(ts: TrainingSet) -> list[str]:
    kept = {r["feature"] for r in feature_ranges(ts).filter("kept").collect()}
    return [f for f in ts.features if f in kept]


def readiness_checks(table_rows: int, label_kept: bool, known: list[str], numeric: list[str],
                     complete_rows: int, varying: list[str], min_rows: int = 30) -> list[tuple[str, str, bool]]:
    """The seven (check, severity, passed) results that gate training."""
    return [
        ("has_rows", "error", table_rows > 0),
        ("has_label", "error", bool(label_kept)),
        ("has_known_feature", "error", len(known) > 0),
        ("has_complete_rows", "error", complete_rows > 0),
        ("has_numeric_feature", "error", len(numeric) > 0),
        ("has_varying_feature", "error", len(varying) > 0),
        ("enough_rows", "warning", complete_rows >= min_rows),
    ]


class NotReadyForTraining(RuntimeError):
    """Raised when an error-severity readiness check fails."""


def require_ready(checks: list[tuple[str, str, bool]]) -> None:
    failed = [c for c, sev, ok in checks if sev == "error" and not ok]
    if failed:
        raise NotReadyForTraining(f"training cannot run: failed checks {failed}")


def class_balance(rows: DataFrame, cap: float = 4.0) -> DataFrame:
    """Class counts, the capped negative-to-positive ratio and candidate positive weights."""
    counts = rows.agg(F.count_if(F.col("target") == 0).alias("negatives"),
                      F.count_if(F.col("target") == 1).alias("positives"))
    ratio = F.when(F.col("positives") > 0,
                   F.least(F.col("negatives") / F.col("positives"), F.lit(cap))).otherwise(F.lit(1.0))
    out = counts.withColumn("ratio", ratio.cast("double"))
    cands = F.array(F.lit(1.0), F.bround(F.col("ratio") * 0.75, 2), F.bround(F.col("ratio"), 2))
    return out.withColumn("candidate_weights", F.array_sort(F.array_distinct(cands)))


@dataclass
class Scaler:
    """Per-feature mean and population deviation, in training order."""

    features: list[str]
    means: list[float]
    stds: list[float]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its z value; a zero deviation gives NULL."""
        cols = []
        for c in df.columns:
            if c in self.features:
                i = self.features.index(c)
                cols.append(F.try_divide(F.col(c) - F.lit(self.means[i]), F.lit(self.stds[i])).alias(c))
            else:
                cols.append(F.col(c))
        return df.select(*cols)

    def table(self, spark) -> DataFrame:
        rows = [(f, i, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.stds))]
        return spark.createDataFrame(rows, "feature string, position int, mean double, std double")


def fit_scaler(rows: DataFrame, features: list[str]) -> Scaler:
    """Means and population deviations from one aggregation over the training rows."""
    stats = rows.agg(*[F.struct(F.avg(f).alias("m"), F.stddev_pop(f).alias("s")).alias(f) for f in features])
    r = stats.first()
    return Scaler(list(features), [r[f]["m"] for f in features], [r[f]["s"] for f in features])


def standardized_long(rows: DataFrame, scaler: Scaler) -> DataFrame:
    """coin, date, feature, mean, std and z per training row and scaled feature."""
    entries = [
        F.struct(F.lit(f).alias("feature"), F.lit(m).alias("mean"), F.lit(s).alias("std"),
                 F.try_divide(F.col(f) - F.lit(m), F.lit(s)).alias("z"))
        for f, m, s in zip(scaler.features, scaler.means, scaler.stds)
    ]
    return rows.select("coin", "date", F.explode(F.array(*entries)).alias("e")).select(
        "coin", "date", "e.feature", "e.mean", "e.std", "e.z"
    )


def fold_sizes(n: int) -> tuple[int, int]:
    """(k, test size) from the number of time units."""
    if n < 4:
        raise ValueError(f"time_series_folds needs at least 4 time units, got {n}")
    if n <= 70:
        return 3, max(1, min(10, n // 4))
    return 5, max(14, min(30, n // 6))


def fold_bounds(n: int) -> list[tuple[int, int, int]]:
    """(fold, first test position, end position) for expanding-window folds."""
    k, test = fold_sizes(n)
    return [(j, n - (k - j) * test, n - (k - j - 1) * test) for j in range(k)]


def unit_positions(rows: DataFrame, order: str = "date") -> tuple[DataFrame, int]:
    """Rows with ``_pos``, their time unit's position from 0, and the number of units.

    ``date``: units are distinct dates (a small table, bounded by the calendar),
    joined back after its size is checked.  ``asset_date``: units are the rows
    ordered by coin, then date.
    """
    if order == "date":
        dates = rows.select("date").distinct()
        ranked = global_row_number(dates, [F.col("date").asc()], "_pos").withColumn("_pos", F.col("_pos") - 1)
        n = ranked.count()
        return join_dimension(rows, ranked, "date"), n
    if order == "asset_date":
        ranked = global_row_number(rows, [F.col("coin").asc(), F.col("date").asc()], "_pos")
        ranked = ranked.withColumn("_pos", F.col("_pos") - 1)
        return ranked, ranked.count()
    raise ValueError("order must be 'date' or 'asset_date'")


def assign_folds(positioned: DataFrame, n: int) -> DataFrame:
    """One row per fold and row that is train or test in it, with ``fold`` and ``role``."""
    bounds = fold_bounds(n)
    folds = F.array(*[F.struct(F.lit(j).alias("fold"), F.lit(s).alias("start"), F.lit(e).alias("end"))
                      for j, s, e in bounds])
    inside = F.filter(folds, lambda b: F.col("_pos") < b["end"])
    out = positioned.select("*", F.explode(inside).alias("_f"))
    role = F.when(F.col("_pos") >= F.col("_f.start"), "test").otherwise("train")
    return out.withColumn("fold", F.col("_f.fold").cast("int")).withColumn("role", role).drop("_f")


def fold_rows(positioned: DataFrame, n: int) -> list[tuple[DataFrame, DataFrame]]:
    """Train and test rows of every fold, each a filter on ``_pos``: no fold needs a join or a copy of its rows."""
    pos = F.col("_pos")
    return [(positioned.filter(pos < start), positioned.filter((pos >= start) & (pos < end))) for _, start, end in fold_bounds(n)]


def align_to(latest: DataFrame, cols: list[str]) -> DataFrame:
    """Long rows (coin, date, position, feature, value) for scoring; missing or NULL becomes 0.

    The zeros go in before scaling, so once scaled they become -mean / std.
    """
    entries = []
    for i, c in enumerate(cols):
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in latest.columns else F.lit(0.0)
        entries.append(F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"), v.alias("value")))
    if not entries:
        return latest.select("coin", "date").limit(0).select(
            "coin", "date", F.lit(0).alias("position"), F.lit("").alias("feature"), F.lit(0.0).alias("value"))
    return latest.select("coin", "date", F.explode(F.array(*entries)).alias("e")).select(
        "coin", "date", "e.position", "e.feature", "e.value"
    )


def aligned_wide(latest: DataFrame, cols: list[str]) -> DataFrame:
    """coin, date and one column per name in ``cols``: the value, or 0 when missing or NULL."""
    return latest.select("coin", "date", *[
        (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in latest.columns else F.lit(0.0)).alias(c)
        for c in cols
    ])


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))
