"""Laws of the approximate and learner-dependent queries, checked on the smallest data folder."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from candlewick.plans import candle_jobs, training_jobs
from candlewick.schema import MEDIAN_FILLED
from candlewick.plans.training import TuningConfig
from candlewick.schema import FEATURE_TABLE_SCHEMA


def test_approx_medians_within_rank_error(spark, sf01):
    approx = {r.feature: (r.median, r.filled_rows) for r in candle_jobs.approx_impute_medians(spark, sf01).collect()}
    exact = {r.feature: r.filled_rows for r in candle_jobs.impute_medians(spark, sf01).collect()}
    warm = candle_jobs.drop_warmup(spark, sf01)
    for f in MEDIAN_FILLED:
        values = sorted(r[0] for r in warm.select(f).collect() if r[0] is not None)
        med, filled = approx[f]
        assert filled == exact[f]
        n = len(values)
        tol = max(1, 0.001 * n)
        positions = [i for i, v in enumerate(values) if v == med]
        assert positions and min(abs(i - (n - 1) / 2) for i in positions) <= tol, f


def test_approx_deciles_follow_the_bucket_rule(spark, sf01):
    got = candle_jobs.approx_volatility_deciles(spark, sf01).toPandas()
    exact = candle_jobs.volatility_deciles(spark, sf01).toPandas()
    merged = got.merge(exact, on=["coin", "date"], suffixes=("", "_exact"))
    assert len(merged) == len(exact)
    both = merged.dropna(subset=["volatility_rank", "volatility_rank_exact"])
    assert (abs(both["volatility_rank"] - both["volatility_rank_exact"]) <= 1).all()
    assert merged["volatility_rank"].isna().equals(merged["volatility_rank_exact"].isna())


@pytest.fixture(scope="module")
def run(spark, sf001):
    return training_jobs.trained(spark, sf001)


def test_out_of_fold_rows_are_the_fold_tests(spark, sf001, run):
    preds = training_jobs.cross_val_predict(spark, sf001, run)
    folds = training_jobs.time_series_folds(spark, sf001).filter(F.col("role") == "test")
    assert preds.select("fold", "coin", "date").exceptAll(folds.select("fold", "coin", "date")).count() == 0
    assert folds.select("fold", "coin", "date").exceptAll(preds.select("fold", "coin", "date")).count() == 0
    bad = preds.filter((F.col("prediction") == 1) != (F.col("probability") > 0.5)).count()
    assert bad == 0 and preds.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_bundle_scaling_equals_standardize_and_reload_is_exact(spark, sf001, run):
    record = {r.feature: r for r in training_jobs.fit_final_model(spark, sf001, run).collect()}
    stats = {r.feature: (r.mean, r.std) for r in training_jobs.standardize(spark, sf001)
             .select("feature", "mean", "std").distinct().collect()}
    assert set(record) == set(stats)
    assert all(math.isclose(record[f].mean, stats[f][0], rel_tol=1e-12, abs_tol=1e-12) for f in stats)
    assert any(r.selected for r in record.values())
    pairs = training_jobs.save_and_load_model(spark, sf001, run).collect()
    assert pairs and all(p.prob_before == p.prob_after for p in pairs)


def test_no_feature_rows_give_no_scores_and_no_report(spark, monkeypatch):
    monkeypatch.setattr(training_jobs, "feature_table", lambda spark, folder: spark.createDataFrame([], FEATURE_TABLE_SCHEMA))
    assert training_jobs.score_latest(spark, "").count() == 0
    assert training_jobs.predict_and_report(spark, "").count() == 0


def test_classifier_ranks_better_than_chance_in_sample(spark, sf001):
    rows = training_jobs.train_classifier(spark, sf001).collect()
    pos = [r.probability for r in rows if r.target == 1]
    neg = [r.probability for r in rows if r.target == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert wins / (len(pos) * len(neg)) >= 0.6
