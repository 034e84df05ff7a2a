"""Calibration of probabilities with a non-decreasing curve fitted per group.

The curve is the least-squares isotonic fit of the observed outcomes.  Rows are
first counted per distinct probability.  Neighbours that decrease are pooled
within slices of the probability range, in parallel, then once more over what
the slices leave: pooling in parts gives the same fit as pooling at once, and a
group's last step sees only the few levels that are left of its rows.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slices of the probability range that are pooled in parallel.
SLICES = 256


def pool(levels: Iterable[tuple[float, float, int, int]]) -> list[tuple[float, float, int, int]]:
    """Merge neighbouring (low, high, rows, positives) levels until their shares of positives increase."""
    pooled: list[tuple[float, float, int, int]] = []
    for low, high, rows, positives in levels:
        while pooled and pooled[-1][3] * rows >= positives * pooled[-1][2]:
            before = pooled.pop()
            low, rows, positives = before[0], before[2] + rows, before[3] + positives
        pooled.append((low, high, rows, positives))
    return pooled


def _pooled(levels: DataFrame, by: list[str]) -> DataFrame:
    fields = ["low", "high", "rows", "positives"]

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values("low")
        out = pd.DataFrame(pool(zip(*(ordered[f].tolist() for f in fields))), columns=fields)
        for key in by:
            out[key] = group[key].iloc[0]
        return out[[*by, *fields]]

    kept = levels.select(*by, *fields)
    return kept.groupBy(*by).applyInPandas(merge, kept.schema)


def calibration_curves(preds: DataFrame, by: str = "run_id") -> DataFrame:
    """Per group, its curve: levels (low, high, value) in ascending order, constant from low to high."""
    levels = preds.where("probability IS NOT NULL AND target IS NOT NULL").groupBy(by, "probability").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("target") == 1).alias("positives")
    )
    levels = levels.select(by, F.floor(F.col("probability") * SLICES).alias("slice"),
                           F.col("probability").alias("low"), F.col("probability").alias("high"), "rows", "positives")
    steps = _pooled(_pooled(levels, [by, "slice"]), [by])
    step = F.struct("low", "high", (F.col("positives") / F.col("rows")).alias("value"))
    return steps.groupBy(by).agg(F.sort_array(F.collect_list(step)).alias("curve"))


def curve_value(curve: str, p: str) -> Column:
    """The curve at ``p``: linear between levels, and the end's value beyond either end."""
    return F.expr(f"""
        transform(array(size(filter({curve}, s -> s.low <= {p}))), n -> CASE
            WHEN n = 0 THEN {curve}[0].value
            WHEN n = size({curve}) OR {p} <= {curve}[n - 1].high THEN {curve}[n - 1].value
            ELSE {curve}[n - 1].value + ({curve}[n].value - {curve}[n - 1].value)
                 * ({p} - {curve}[n - 1].high) / ({curve}[n].low - {curve}[n - 1].high)
        END)[0]""")


def calibrate(scores: DataFrame, curves: DataFrame, by: str = "model_run", curve_by: str = "run_id") -> DataFrame:
    """Scores with ``calibrated``, the value of their model's curve; NULL for a model without one."""
    fitted = curves.select(F.col(curve_by).alias(by), "curve")
    return scores.join(fitted, by, "left").withColumn("calibrated", curve_value("curve", "probability")).drop("curve")
