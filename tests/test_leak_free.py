"""Evaluation without hindsight: labels from past edges, and fits that test rows cannot change."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from candlewick.operators import bars as B
from candlewick.plans import features, leak_free
from candlewick.sources import tables


@pytest.fixture(scope="module")
def unfilled(spark, sf001):
    rows = leak_free.unfilled_rows(B.daily_bars(tables.candles(spark, sf001))).cache()
    yield rows
    rows.unpersist()


def middle_date(rows) -> dt.date:
    dates = sorted(r[0] for r in rows.select("date").distinct().collect())
    return dates[len(dates) * 2 // 3]


def test_labels_come_from_edges_of_learned_rows(spark, unfilled):
    start = middle_date(unfilled)
    got = leak_free.label_by_past(unfilled, start).select("coin", "next_volatility", "next_date", "learned", "target").collect()
    assert {r.learned for r in got} == {True, False}
    past = {}
    for r in got:
        known = r.next_volatility is not None and r.next_date is not None and r.next_date < start
        assert r.learned == known
        if known:
            past.setdefault(r.coin, []).append(r.next_volatility)
    edges = {coin: np.unique(np.quantile(v, np.arange(11) / 10)) for coin, v in past.items()}
    differing = 0
    for r in got:
        mine = edges.get(r.coin, [])
        if r.next_volatility is None or len(mine) < 2:
            assert r.target is None
        elif np.abs(np.asarray(mine) - r.next_volatility).min() > 1e-9:
            differing += r.target != int((mine < r.next_volatility).sum() - 1 >= 8)
    assert differing == 0
