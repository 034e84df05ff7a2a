"""From daily bars to the 26-column feature table.

bars -> 23 indicators and next_volatility -> per-coin deciles -> target ->
drop warm-up rows -> medians over all coins -> fills -> projection.  Deciles
therefore see the warm-up rows and the medians do not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from candlewick.operators import cleaning, indicators, labels, point_in_time
from candlewick.schema import INDICATOR_SCHEMA, MEDIAN_FILLED


def labelled_bars(bars: DataFrame, periods: float = indicators.ANNUAL_PERIODS, min_bucket: int = 8) -> DataFrame:
    """Bars with the 23 raw indicators, next_volatility, volatility_rank and target."""
    out = indicators.add_indicators(bars, periods)
    out = labels.volatility_deciles(out)
    return labels.volatility_target(out, min_bucket)


def raw_indicator_table(bars: DataFrame) -> DataFrame:
    """coin, date and the 23 indicators exactly as computed, before labels, drops and fills."""
    return indicators.add_indicators(bars).select(*INDICATOR_SCHEMA.fieldNames())


def warm_rows(bars: DataFrame) -> DataFrame:
    """Labelled bars without each coin's warm-up rows, indicators still unfilled."""
    return cleaning.drop_warmup(labelled_bars(bars))


def cleaned(warm: DataFrame, approximate_medians: bool = False) -> DataFrame:
    """The feature table from warm rows, which are read twice: for their medians and to be filled."""
    medians = cleaning.approx_column_medians(warm) if approximate_medians else cleaning.column_medians(warm)
    filled = cleaning.impute_defaults(cleaning.impute_medians(warm, medians))
    return cleaning.project_feature_table(filled)


def feature_table(bars: DataFrame, approximate_medians: bool = False) -> DataFrame:
    """The cleaned feature table: one row per kept (coin, date).

    The warm rows feed both the median aggregation and the filled output, so
    they are persisted once; a lost block is recomputed from lineage.
    """
    return cleaned(warm_rows(bars).persist(StorageLevel.MEMORY_AND_DISK), approximate_medians)


def store_feature_table(bars: DataFrame, write: Callable[[DataFrame], object]) -> None:
    """Build the feature table, hand it to ``write`` and then free the memory of its warm rows for later steps."""
    warm = warm_rows(bars).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write(cleaned(warm))
    finally:
        warm.unpersist()


def point_in_time_table(bars: DataFrame) -> DataFrame:
    """The feature table without hindsight, for backtests.

    A row's fills use rows up to its date, and its label the coin's values known
    once the next bar was complete; the label of a coin's last bar is NULL.
    """
    warm = cleaning.drop_warmup(point_in_time.known_target(indicators.add_indicators(bars)))
    warm = warm.persist(StorageLevel.MEMORY_AND_DISK)
    return cleaning.project_feature_table(cleaning.impute_defaults(point_in_time.fill_known_medians(warm, MEDIAN_FILLED)))
