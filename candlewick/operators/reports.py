"""Daily scoring reports: current scores, rankings, confidence statistics and the nested report.

A scoring day may have been rescored; the latest ``scored_at`` per coin and
day is current.  That reduction is a hash aggregate with ``max_by`` on the
timestamp.  The nested report collects one entry per coin and day, which is
the report itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.evaluation import METRICS, classification_metrics, roc_auc
from candlewick.operators.ranking import rank_within

MODEL_TYPE = "spark-mllib-gbt"


def current_scores(score_log: DataFrame, day: str = "run_date", values: tuple[str, ...] = ("probability",)) -> DataFrame:
    """Per day and coin, the values of the latest scoring; repeated rows count once."""
    return score_log.groupBy(day, "coin").agg(*[F.max_by(v, "scored_at").alias(v) for v in values])


def rounded_probability(p: str | Column = "probability", digits: int = 6) -> Column:
    return F.round(F.col(p) if isinstance(p, str) else p, digits)


def rank_order() -> list[Column]:
    return [F.col("volatility_probability").desc(), F.col("coin").asc()]


def rank_predictions(scores: DataFrame, day: str = "run_date") -> DataFrame:
    """Rank 1.. per day by probability rounded to 6 decimals, ties by coin."""
    out = scores.withColumn("volatility_probability", rounded_probability())
    return rank_within(out, [day], rank_order()).select(day, "rank", "coin", "volatility_probability")


def most_volatile_asset(scores: DataFrame, day: str = "run_date") -> DataFrame:
    return rank_predictions(scores, day).filter(F.col("rank") == 1).select(day, "coin", "volatility_probability")


def confidence_stats(scores: DataFrame, day: str = "run_date") -> DataFrame:
    """Count, mean, min, max and population deviation of the unrounded probabilities per day."""
    return scores.groupBy(day).agg(
        F.count(F.lit(1)).alias("coins"),
        F.avg("probability").alias("mean"),
        F.min("probability").alias("min"),
        F.max("probability").alias("max"),
        F.stddev_pop("probability").alias("std"),
    )


def prediction_report(scores: DataFrame, day: str = "run_date", model_type: str = MODEL_TYPE) -> DataFrame:
    """One nested report per day: ranked rounded probabilities, top coin and statistics.

    Entries are sorted by negated rounded probability, then coin, which is the
    ranking order, without a comparator function.
    """
    entry = F.struct(
        (-rounded_probability()).alias("k"),
        F.col("coin").alias("coin"),
        rounded_probability().alias("volatility_probability"),
    )
    grouped = scores.groupBy(day).agg(
        F.sort_array(F.collect_list(entry)).alias("_entries"),
        F.struct(
            F.avg("probability").alias("mean"),
            F.min("probability").alias("min"),
            F.max("probability").alias("max"),
            F.stddev_pop("probability").alias("std"),
        ).alias("confidence_stats"),
    )
    preds = F.transform("_entries", lambda e: F.struct(e["coin"].alias("coin"),
                                                       e["volatility_probability"].alias("volatility_probability")))
    return grouped.select(
        F.date_format(day, "yyyy-MM-dd").alias("prediction_date"),
        F.col("_entries")[0]["coin"].alias("most_volatile_coin"),
        preds.alias("predictions"),
        "confidence_stats",
        F.lit(model_type).alias("model_type"),
    )


def prediction_outcomes(scored: DataFrame, day: str = "run_date") -> DataFrame:
    """Live metrics per scoring day from scores with their ``outcome`` (1, 0, or NULL while unknown).

    Metrics cover the known outcomes; ``hit`` tells whether the day's top coin turned volatile.
    """
    known = scored.where("outcome IS NOT NULL").select(
        day, "probability", F.col("outcome").alias("target"), (F.col("probability") > 0.5).cast("int").alias("prediction"))
    counts = scored.groupBy(day).agg(
        F.count(F.lit(1)).alias("coins"), F.count("outcome").alias("known"), F.count_if(F.col("outcome") == 1).alias("volatile"))
    top = most_volatile_asset(scored, day).select(day, "coin").join(scored.select(day, "coin", "outcome"), [day, "coin"])
    top = top.select(day, F.col("coin").alias("most_volatile_coin"), (F.col("outcome") == 1).alias("hit"))
    return (
        counts.join(classification_metrics(known, [day]).drop("rows"), day, "left")
        .join(roc_auc(known, [day]).select(day, "roc_auc"), day, "left")
        .join(top, day)
        .select(day, "coins", "known", "volatile", *METRICS, "roc_auc", "most_volatile_coin", "hit")
    )


def latest_report(reports: DataFrame, today: str) -> DataFrame:
    """The report of ``today`` (yyyy-MM-dd) if stored, else the newest one; a distributed top-1."""
    is_today = (F.col("prediction_date") == F.lit(today)).cast("int")
    return reports.orderBy(is_today.desc(), F.col("prediction_date").desc()).limit(1)
