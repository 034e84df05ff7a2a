"""Warm-up removal and gap filling of the labelled indicator table.

Order matters: labels are computed on all bars, warm-up rows are dropped, the
medians are taken over the remaining rows of all coins, and only then are the
gaps filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.selection import exact_medians
from candlewick.schema import DEFAULT_FILLS, FEATURE_TABLE_COLUMNS, MEDIAN_FILLED

CRITICAL = ("return_pct", "volatility_1d", "ma_5d")


def drop_warmup(df: DataFrame, critical: tuple[str, ...] = CRITICAL) -> DataFrame:
    """Rows whose return, range volatility and 5-bar average are all known."""
    cond = None
    for c in critical:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def _unpivot(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).unpivot([], cols, "feature", "value")


def column_medians(df: DataFrame, cols: list[str] = MEDIAN_FILLED) -> DataFrame:
    """Exact median and NULL count per column, one row per column.

    Found by distributed selection (:mod:`candlewick.operators.selection`), so
    no column's values are gathered in one task.
    """
    return exact_medians(df, cols)


def single_task_medians(df: DataFrame, cols: list[str] = MEDIAN_FILLED) -> DataFrame:
    """Exact medians from Spark's ``median`` aggregate: one task per column merges all distinct values."""
    long = _unpivot(df, cols)
    return long.groupBy("feature").agg(
        F.median("value").alias("median"),
        F.count_if(F.col("value").isNull()).alias("filled_rows"),
    )


def approx_column_medians(df: DataFrame, cols: list[str] = MEDIAN_FILLED,
                          accuracy: int = 10_000) -> DataFrame:
    """Median within about n/accuracy ranks per column, from a bounded sketch."""
    long = _unpivot(df, cols)
    return long.groupBy("feature").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
        F.count_if(F.col("value").isNull()).alias("filled_rows"),
    )


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """coalesce each named column with a constant; other columns pass through."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(values[c]).cast("double")).alias(c)
            if c in values and values[c] is not None else F.col(c)
            for c in df.columns
        ]
    )


def impute_medians(df: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill the volatility-type columns with their medians.

    The medians table has one row per column (at most a dozen), so it is read
    to the driver and applied as literals instead of joining a statistics row.
    """
    values = {r["feature"]: r["median"] for r in medians.collect()}
    return fill_with(df, values)


def impute_defaults(df: DataFrame, fills: dict[str, float] = DEFAULT_FILLS) -> DataFrame:
    """Neutral RSI, mid-band position, zero momentum and MACD; ma_10d falls back to ma_5d."""
    out = fill_with(df, fills)
    return out.withColumn("ma_10d", F.coalesce(F.col("ma_10d"), F.col("ma_5d")))


def project_feature_table(df: DataFrame) -> DataFrame:
    return df.select(*FEATURE_TABLE_COLUMNS)
