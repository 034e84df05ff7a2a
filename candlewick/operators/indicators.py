"""Trend, momentum and volatility indicators on daily bars, per coin in date order.

Windows count bars, not days: missing dates are never filled.  A rolling value
is NULL unless its whole window exists and every input in it is known.  All
indicators are built-in window expressions over one ``(coin)`` partitioning,
so the chain needs one exchange on the coin; window stages on the same spec
share one sort.  The recursive averages (EMA, MACD, weighted deviation) use
:func:`candlewick.functions.decay.decayed_sums`, which adds one sort per
family of decays.  Each function adds its columns and keeps all others, so
they compose with ``DataFrame.transform``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import parkinson_factor, positive_log_ratio, safe_div
from candlewick.functions.decay import DecayTerm, decayed_sums
from candlewick.schema import FEATURES

KEY = "coin"
ORDER = "date"
ANNUAL_PERIODS = 365.0


def _w(key: str = KEY, order: str = ORDER):
    return Window.partitionBy(key).orderBy(order)


def _frame(n: int, key: str = KEY, order: str = ORDER):
    return _w(key, order).rowsBetween(-(n - 1), 0)


def _running(key: str = KEY, order: str = ORDER):
    return _w(key, order).rowsBetween(Window.unboundedPreceding, 0)


def rolling(fn, c: str, n: int) -> Column:
    """``fn`` over this row and the n - 1 before it; NULL unless all n values are known."""
    fr = _frame(n)
    return F.when(F.count(c).over(fr) == n, fn(c).over(fr))


def _decay(span: float) -> tuple[float, float, float]:
    """(alpha, d, -ln d) of an exponential average with the given span."""
    if span <= 1:
        raise ValueError("span must be above 1")
    alpha = 2.0 / (span + 1.0)
    d = 1.0 - alpha
    return alpha, d, -math.log(d)


# ----------------------------------------------------------------------------- single-bar values


def intraday_return(bars: DataFrame) -> DataFrame:
    """return_pct = (close - open) / open * 100; NULL for a zero or unknown open."""
    return bars.withColumn("return_pct", safe_div(F.col("close") - F.col("open"), "open") * 100.0)


def range_volatility(bars: DataFrame) -> DataFrame:
    """volatility_1d = (high - low) / open * 100; a swapped high and low stays negative."""
    return bars.withColumn("volatility_1d", safe_div(F.col("high") - F.col("low"), "open") * 100.0)


def parkinson_volatility(bars: DataFrame, periods: float = ANNUAL_PERIODS) -> DataFrame:
    """Annualized single-bar Parkinson estimate |ln(high / low)| * sqrt(periods / (4 ln 2))."""
    return bars.withColumn(
        "parkinson_vol", F.abs(positive_log_ratio("high", "low")) * F.lit(parkinson_factor(periods))
    )


# ----------------------------------------------------------------------------- finite windows


def log_return(bars: DataFrame) -> DataFrame:
    """ln(close / previous bar's close); NULL on the first bar or for a non-positive close."""
    return bars.withColumn("log_return", positive_log_ratio("close", F.lag("close").over(_w())))


def rolling_return_std(df: DataFrame, n: int = 3) -> DataFrame:
    """Sample deviation of return_pct over n bars."""
    return df.withColumn(f"ret_std_{n}d", rolling(F.stddev_samp, "return_pct", n))


def moving_averages(bars: DataFrame, ns: tuple[int, ...] = (5, 10)) -> DataFrame:
    """Simple means of close over n bars, named ma_{n}d."""
    return bars.select("*", *[rolling(F.avg, "close", n).alias(f"ma_{n}d") for n in ns])


def rolling_range_volatility(df: DataFrame, ns: tuple[int, ...] = (3, 7)) -> DataFrame:
    """Means of volatility_1d over n bars, named volatility_{n}d."""
    return df.select("*", *[rolling(F.avg, "volatility_1d", n).alias(f"volatility_{n}d") for n in ns])


def bollinger(bars: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Bollinger bands of close: middle, upper, lower, relative width and position (not clamped)."""
    m, s = F.col("bb_middle"), F.col("_cw_bb_s")
    out = bars.select(
        "*",
        rolling(F.avg, "close", n).alias("bb_middle"),
        rolling(F.stddev_samp, "close", n).alias("_cw_bb_s"),
    )
    return out.select(
        *[c for c in bars.columns],
        "bb_middle",
        (m + k * s).alias("bb_upper"),
        (m - k * s).alias("bb_lower"),
        safe_div(2 * k * s, m).alias("bb_width"),
        safe_div(F.col("close") - (m - k * s), 2 * k * s).alias("bb_pos"),
    )


def rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    """RSI from plain means of gains and losses over n bars (not Wilder smoothing).

    A missing difference counts as gain 0 and loss 0, so the first value is at
    bar n.  NULL when gains and losses are both 0.
    """
    diff = F.col("close") - F.lag("close").over(_w())
    staged = bars.select(
        "*",
        F.when(diff > 0, diff).otherwise(0.0).alias("_cw_gain"),
        F.when(diff < 0, -diff).otherwise(0.0).alias("_cw_loss"),
    )
    fr = _frame(n)
    g, l = F.avg("_cw_gain").over(fr), F.avg("_cw_loss").over(fr)
    return staged.withColumn(
        f"rsi_{n}d", F.when(F.count(F.lit(1)).over(fr) == n, safe_div(g * 100.0, g + l))
    ).drop("_cw_gain", "_cw_loss")


def momentum(bars: DataFrame, ns: tuple[int, ...] = (5, 10)) -> DataFrame:
    """Percent change of the forward-filled close over n bars, named mom_{n}d."""
    staged = bars.withColumn("_cw_fc", F.last("close", ignorenulls=True).over(_running()))
    return staged.select(
        *bars.columns,
        *[
            ((safe_div("_cw_fc", F.lag("_cw_fc", n).over(_w())) - 1.0) * 100.0).alias(f"mom_{n}d")
            for n in ns
        ],
    )


def realized_volatility(df: DataFrame, ns: tuple[int, ...] = (5, 10, 30),
                        periods: float = ANNUAL_PERIODS) -> DataFrame:
    """Sample deviation of log_return over n bars times sqrt(periods); first value at bar n + 1."""
    root = math.sqrt(periods)
    return df.select(
        "*", *[(rolling(F.stddev_samp, "log_return", n) * root).alias(f"realized_vol_{n}d") for n in ns]
    )


def vol_of_vol(df: DataFrame, n: int = 10, source: str = "realized_vol_5d") -> DataFrame:
    """Sample deviation of the 5-bar realized volatility over n bars."""
    return df.withColumn(f"vol_of_vol_{n}d", rolling(F.stddev_samp, source, n))


def next_volatility(df: DataFrame) -> DataFrame:
    """The next bar's volatility_1d, however many days later; NULL on the last bar."""
    return df.withColumn("next_volatility", F.lead("volatility_1d").over(_w()))


# ----------------------------------------------------------------------------- exponential windows


def _observation_gaps(df: DataFrame, x: str, tag: str) -> DataFrame:
    """Row number and the row number of the previous known value of ``x``."""
    out = df.withColumn(f"{tag}_rn", F.row_number().over(_w()))
    prev = F.last(F.when(F.col(x).isNotNull(), F.col(f"{tag}_rn")), ignorenulls=True)
    return out.withColumn(
        f"{tag}_prev", prev.over(_w().rowsBetween(Window.unboundedPreceding, -1))
    )


def ema(df: DataFrame, x: str, spans: dict[str, float]) -> DataFrame:
    """Recursive exponential averages of ``x`` seeded with its first known value.

    ``y = d * y_prev + alpha * x``; a NULL input repeats the last output, and a
    value after g NULL bars gives ``(d^(g+1) * y_prev + alpha * x) / (d^(g+1) + alpha)``.
    Before the first known value the output is NULL.  ``spans`` maps output
    names to spans.
    """
    tag = f"_cw_ema_{x}"
    out = _observation_gaps(df, x, tag)
    rn, prev, xv = F.col(f"{tag}_rn"), F.col(f"{tag}_prev"), F.col(x)
    seen = F.last(x, ignorenulls=True).over(_running()).isNotNull()
    terms, fastest = {}, None
    for name, span in spans.items():
        alpha, _, lam = _decay(span)
        # -ln of the weight kept by the previous output; the exponent is capped where
        # the old weight is already far below double precision.
        inc = F.when(xv.isNotNull() & prev.isNotNull(),
                     F.log1p(F.lit(alpha) * F.exp(F.least((rn - prev) * lam, F.lit(700.0))))).otherwise(0.0)
        out = out.withColumn(f"{tag}_inc_{name}", inc)
        out = out.withColumn(f"{tag}_c_{name}", F.sum(f"{tag}_inc_{name}").over(_running()))
        u = (F.when(xv.isNull(), 0.0).when(prev.isNull(), xv)
             .otherwise(-F.expm1(-F.col(f"{tag}_inc_{name}")) * xv))
        terms[f"{tag}_s_{name}"] = DecayTerm(f"{tag}_c_{name}", u)
        if fastest is None or lam > fastest[1]:
            fastest = (name, lam)
    out = out.withColumn(f"{tag}_seen", seen)
    out = decayed_sums(out, [KEY], [ORDER], F.col(f"{tag}_c_{fastest[0]}"), terms)
    out = out.select("*", *[F.when(F.col(f"{tag}_seen"), F.col(f"{tag}_s_{n}")).alias(n) for n in spans])
    return out.drop(*[c for c in out.columns if c.startswith(tag)])


def ema_close(bars: DataFrame, spans: tuple[int, ...] = (12, 26)) -> DataFrame:
    """Exponential averages of close, named ema_{span}."""
    return ema(bars, "close", {f"ema_{s}": s for s in spans})


RN = "_cw_rn"
FIRST_CLOSE = "_cw_first_close"
N_LOG_RETURNS = "_cw_n_log_returns"
PREV_RETURN, PREV_RETURN_RN = "_cw_prev_return", "_cw_prev_return_rn"


def _previous_return() -> list[Column]:
    """The known log return before this row, and its row number."""
    before = _w().rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("log_return").isNotNull(), F.col(RN))
    return [F.last("log_return", ignorenulls=True).over(before).alias(PREV_RETURN),
            F.last(known, ignorenulls=True).over(before).alias(PREV_RETURN_RN)]


def _position_columns(df: DataFrame) -> DataFrame:
    """Helpers on the plain ``(coin, date)`` spec that the block stages need later.

    Computing them before any block sort keeps the later stages from sorting
    on ``(coin, date)`` again.
    """
    before = _w().rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumn(RN, F.row_number().over(_w()).cast("double"))
    if "close" in df.columns:
        first = F.col("close").isNotNull() & F.last("close", ignorenulls=True).over(before).isNull()
        out = out.withColumn(FIRST_CLOSE, first)
    if "log_return" in df.columns:
        out = out.select("*", F.count("log_return").over(_running()).alias(N_LOG_RETURNS), *_previous_return())
    return out


def _position_decays(df: DataFrame, terms_by_name: dict[str, tuple[float, Column, float]]) -> DataFrame:
    """Decayed sums whose weights age with the bar position: ``w_i = d^(t - i)``.

    ``terms_by_name`` maps an output name to (lambda = -ln d, term, multiplier).
    All share one block column derived from the fastest-growing exponent.
    Needs the row-number column of :func:`_position_columns`.
    """
    tag = "_cw_pos"
    lams = sorted({lam for lam, _, _ in terms_by_name.values()})
    c_name = {lam: f"{tag}_c{i}" for i, lam in enumerate(lams)}
    out = df.select("*", *[(F.col(RN) * lam).alias(c_name[lam]) for lam in lams])
    growth = max(lam * mult for lam, _, mult in terms_by_name.values())
    terms = {n: DecayTerm(c_name[lam], u, mult) for n, (lam, u, mult) in terms_by_name.items()}
    out = decayed_sums(out, [KEY], [ORDER], F.col(RN) * growth, terms)
    return out.drop(*c_name.values())


def _signal_term(signal: float) -> tuple[float, Column, float]:
    alpha, _, lam = _decay(signal)
    m = F.col("macd")
    u = F.when(m.isNull(), 0.0).when(F.col(FIRST_CLOSE), m).otherwise(alpha * m)
    return lam, u, 1.0


def _with_signal(df: DataFrame) -> DataFrame:
    out = df.withColumn("macd_signal", F.when(F.col("macd").isNotNull(), F.col("_cw_sig")))
    return out.withColumn("macd_diff", F.col("macd") - F.col("macd_signal")).drop("_cw_sig")


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD line, its exponential signal line and their difference.

    All three are NULL before the first known close and 0 at it.  The MACD line
    is known on every later bar (a NULL close repeats both averages), so its
    signal average ages with the bar position.
    """
    out = _position_columns(bars)
    out = ema(out, "close", {"_cw_fast": fast, "_cw_slow": slow})
    out = out.withColumn("macd", F.col("_cw_fast") - F.col("_cw_slow"))
    out = _with_signal(_position_decays(out, {"_cw_sig": _signal_term(signal)}))
    return out.drop("_cw_fast", "_cw_slow", RN, FIRST_CLOSE)


def _ewm_terms(spans: tuple[int, ...]) -> dict[str, tuple[float, Column, float]]:
    """Weighted sums over all known log returns but the latest one.

    Each return joins the sums when the next known one arrives, aged by the bars between.
    """
    x, gap = F.col(PREV_RETURN), F.col(RN) - F.col(PREV_RETURN_RN)
    joins = F.col("log_return").isNotNull() & x.isNotNull()
    terms = {}
    for s in spans:
        _, _, lam = _decay(s)
        weight = F.exp(gap * -lam)
        for name, term, power in (("w", weight, 1.0), ("a", weight * x, 1.0), ("b", weight * x * x, 1.0),
                                  ("w2", weight * weight, 2.0)):
            terms[f"_cw_{name}_{s}"] = (lam, F.when(joins, term).otherwise(0.0), power)
    return terms


def _ewm_columns(spans: tuple[int, ...], periods: float) -> list[Column]:
    """The deviations, with the latest return x (weight e) kept apart from the sums over earlier ones.

    With it multiplied out, ``W * B - A^2`` and ``W^2 - W2`` hold no difference of nearly equal
    numbers when a long gap has left the earlier returns hardly any weight.
    """
    known = F.col("log_return").isNotNull()
    x = F.coalesce("log_return", PREV_RETURN)
    age = F.when(known, 0.0).otherwise(F.col(RN) - F.col(PREV_RETURN_RN))
    cols = []
    for s in spans:
        _, _, lam = _decay(s)
        e = F.exp(age * -lam)
        w, a, b, w2 = (F.col(f"_cw_{p}_{s}") for p in ("w", "a", "b", "w2"))
        var = safe_div(e * (b - 2.0 * x * a + x * x * w) + (w * b - a * a), 2.0 * e * w + (w * w - w2))
        value = F.sqrt(F.greatest(var, F.lit(0.0)) * periods)
        cols.append(F.when(F.col(N_LOG_RETURNS) >= 2, value).alias(f"ewm_vol_{s}d"))
    return cols


def ewm_volatility(df: DataFrame, spans: tuple[int, ...] = (5, 10, 30),
                   periods: float = ANNUAL_PERIODS) -> DataFrame:
    """Bias-corrected exponentially weighted deviation of log_return, annualized.

    Weights are ``d^(t - i)`` over bar positions, so NULL bars still age them.
    ``variance = (W * B - A^2) / (W^2 - W2)``, clamped at 0; NULL below two known
    log returns.
    """
    out = _position_decays(_position_columns(df), _ewm_terms(spans))
    out = out.select("*", *_ewm_columns(spans, periods))
    return out.drop(*[c for c in out.columns if c.startswith("_cw_")])


# ----------------------------------------------------------------------------- the whole chain


def add_indicators(bars: DataFrame, periods: float = ANNUAL_PERIODS) -> DataFrame:
    """Bars plus the 23 raw indicators and ``next_volatility``, before any fill.

    The chain is written as one ``select`` per dependency stage, so the plan
    stays shallow.  Every window on the plain ``(coin, date)`` spec comes first
    and shares one sort; the two EMAs of close then share one block sort, and
    the signal line with the three weighted deviations share another.
    """
    w = _w()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    run = _running()
    close = F.col("close")
    root = math.sqrt(periods)
    a = bars.select(
        *bars.columns,
        safe_div(close - F.col("open"), "open").__mul__(100.0).alias("return_pct"),
        safe_div(F.col("high") - F.col("low"), "open").__mul__(100.0).alias("volatility_1d"),
        (F.abs(positive_log_ratio("high", "low")) * F.lit(parkinson_factor(periods))).alias("parkinson_vol"),
    )
    b = a.select(
        "*",
        F.lag("close").over(w).alias("_cw_prev_close"),
        rolling(F.stddev_samp, "return_pct", 3).alias("ret_std_3d"),
        rolling(F.avg, "close", 5).alias("ma_5d"),
        rolling(F.avg, "close", 10).alias("ma_10d"),
        rolling(F.avg, "volatility_1d", 3).alias("volatility_3d"),
        rolling(F.avg, "volatility_1d", 7).alias("volatility_7d"),
        rolling(F.avg, "close", 20).alias("bb_middle"),
        rolling(F.stddev_samp, "close", 20).alias("_cw_bb_s"),
        F.last("close", ignorenulls=True).over(run).alias("_cw_fc"),
        F.lead("volatility_1d").over(w).alias("next_volatility"),
        F.row_number().over(w).cast("double").alias(RN),
        (close.isNotNull() & F.last("close", ignorenulls=True).over(before).isNull()).alias(FIRST_CLOSE),
    )
    diff = close - F.col("_cw_prev_close")
    m, sd = F.col("bb_middle"), F.col("_cw_bb_s")
    c = b.select(
        "*",
        positive_log_ratio("close", "_cw_prev_close").alias("log_return"),
        F.when(diff > 0, diff).otherwise(0.0).alias("_cw_gain"),
        F.when(diff < 0, -diff).otherwise(0.0).alias("_cw_loss"),
        safe_div(4 * sd, m).alias("bb_width"),
        safe_div(close - (m - 2 * sd), 4 * sd).alias("bb_pos"),
    )
    fr14 = _frame(14)
    g, l = F.avg("_cw_gain").over(fr14), F.avg("_cw_loss").over(fr14)
    prev_obs = F.last(F.when(close.isNotNull(), F.col(RN)), ignorenulls=True).over(before)
    d = c.select(
        "*",
        F.when(F.count(F.lit(1)).over(fr14) == 14, safe_div(g * 100.0, g + l)).alias("rsi_14d"),
        *[((safe_div("_cw_fc", F.lag("_cw_fc", n).over(w)) - 1.0) * 100.0).alias(f"mom_{n}d") for n in (5, 10)],
        *[(rolling(F.stddev_samp, "log_return", n) * root).alias(f"realized_vol_{n}d") for n in (5, 10, 30)],
        prev_obs.alias("_cw_prev_obs"),
        F.count("log_return").over(run).alias(N_LOG_RETURNS),
        *_previous_return(),
    )
    spans = {"_cw_fast": 12.0, "_cw_slow": 26.0}
    incs, us = {}, {}
    rn, prev = F.col(RN), F.col("_cw_prev_obs")
    for name, span in spans.items():
        alpha, _, lam = _decay(span)
        incs[name] = F.when(close.isNotNull() & prev.isNotNull(),
                            F.log1p(F.lit(alpha) * F.exp(F.least((rn - prev) * lam, F.lit(700.0))))).otherwise(0.0)
    e = d.select("*", *[inc.alias(f"_cw_inc{n}") for n, inc in incs.items()])
    f = e.select(
        "*",
        rolling(F.stddev_samp, "realized_vol_5d", 10).alias("vol_of_vol_10d"),
        *[F.sum(f"_cw_inc{n}").over(run).alias(f"_cw_c{n}") for n in spans],
    )
    terms = {}
    for name in spans:
        inc = F.col(f"_cw_inc{name}")
        u = F.when(close.isNull(), 0.0).when(prev.isNull(), close).otherwise(-F.expm1(-inc) * close)
        terms[name] = DecayTerm(f"_cw_c{name}", u)
    g2 = decayed_sums(f, [KEY], [ORDER], F.col("_cw_c_cw_fast"), terms)
    seen = F.col("_cw_fc").isNotNull()
    h = g2.select("*", (F.when(seen, F.col("_cw_fast")) - F.when(seen, F.col("_cw_slow"))).alias("macd"))
    k = _position_decays(h, {"_cw_sig": _signal_term(9), **_ewm_terms((5, 10, 30))})
    out = k.select(
        "*",
        F.when(F.col("macd").isNotNull(), F.col("_cw_sig")).alias("macd_signal"),
        *_ewm_columns((5, 10, 30), periods),
    )
    out = out.withColumn("macd_diff", F.col("macd") - F.col("macd_signal"))
    keep = ["coin", "date", "open", "high", "low", "close", "log_return", *FEATURES, "next_volatility"]
    return out.select(*keep)
