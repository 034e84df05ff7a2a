"""Training preparation and learning: class weights, scaling, folds, alignment, model bundle."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from candlewick.operators import training as TR

D0 = dt.date(2024, 1, 1)


@pytest.mark.parametrize("neg,pos,weights", [(90, 10, [1.0, 3.0, 4.0]), (60, 40, [1.0, 1.12, 1.5]),
                                             (10, 0, [0.75, 1.0])])
def test_class_balance_examples(spark, neg, pos, weights):
    rows = spark.createDataFrame([(0,)] * neg + [(1,)] * pos, "target int")
    assert TR.class_balance(rows).first().candidate_weights == weights


def test_standardize_population_deviation(spark):
    rows = spark.createDataFrame([("c", D0, 0, float(v)) for v in (1, 2, 3)], "coin string, date date, target int, x double")
    sc = TR.fit_scaler(rows, ["x"])
    z = sorted(r.z for r in TR.standardized_long(rows, sc).collect())
    assert all(math.isclose(a, b, rel_tol=1e-6) for a, b in zip(z, [-1.224745, 0.0, 1.224745]))


def test_null_shares_keep_exactly_half(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (2.0, 3.0), (None, None)], "a double, b double")
    got = {r.column: r.kept for r in TR.null_shares(df, ["a", "b"]).collect()}
    assert got == {"a": True, "b": False}


@pytest.mark.parametrize("n,starts", [(40, [10, 20, 30]), (200, [50, 80, 110, 140, 170]), (60, [30, 40, 50])])
def test_fold_bounds(n, starts):
    assert [s for _, s, _ in TR.fold_bounds(n)] == starts


def test_folds_never_split_a_date_and_train_before_test(spark):
    rows = spark.createDataFrame([(c, D0 + dt.timedelta(days=d)) for c in "ab" for d in range(40)], "coin string, date date")
    positioned, n = TR.unit_positions(rows, "date")
    folds = TR.assign_folds(positioned, n).collect()
    assert n == 40
    for j in range(3):
        test = {r.date for r in folds if r.fold == j and r.role == "test"}
        train = {r.date for r in folds if r.fold == j and r.role == "train"}
        assert len(test) == 10 and max(train) < min(test)
    with pytest.raises(ValueError):
        TR.fold_sizes(3)


def test_alignment_zero_comes_before_scaling(spark):
    latest = spark.createDataFrame([("c", D0, None)], "coin string, date date, x double")
    wide = TR.aligned_wide(latest, ["x", "missing"])
    scaled = TR.Scaler(["x", "missing"], [2.0, 0.0], [4.0, 1.0]).apply(wide).first()
    assert scaled.x == -0.5 and scaled.missing == 0.0


def planted(spark, n=400, seed=3):
    """Made-up rows whose label is decided by one feature, for a learning test."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        signal, noise = rng.gauss(0, 1), rng.gauss(0, 1)
        rows.append(("c", D0 + dt.timedelta(days=i), int(signal > 0.8), signal, noise))
    return spark.createDataFrame(rows, "coin string, date date, target int, signal double, noise double")


def test_readiness_stops_training():
    checks = TR.readiness_checks(0, True, [], [], 0, [])
    with pytest.raises(TR.NotReadyForTraining):
        TR.require_ready(checks)
    assert dict((c, ok) for c, _, ok in TR.readiness_checks(10, True, ["a"], ["a"], 10, ["a"]))["enough_rows"] is False


def test_folds_are_ranges_of_positions(spark):
    # Made-up rows: two coins on each of 40 days.
    rows = spark.sql("SELECT concat('c', k) AS coin, date_add(DATE'2026-01-01', CAST(id AS INT)) AS date FROM range(40), (SELECT explode(array(1, 2)) AS k)")
    positioned, n = TR.unit_positions(rows)
    folds = TR.assign_folds(positioned, n)
    for j, sides in enumerate(TR.fold_rows(positioned, n)):
        for role, got in zip(("train", "test"), sides):
            want = folds.filter((folds.fold == j) & (folds.role == role)).select("coin", "date")
            assert sorted(map(tuple, got.select("coin", "date").collect())) == sorted(map(tuple, want.collect()))
