"""Fold metrics, ROC AUC, importances and score reports on deterministic tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest

from candlewick.operators import evaluation as E
from candlewick.operators import reports as R


def preds(spark, targets, predictions, probs):
    rows = [(1, 0, t, p, q) for t, p, q in zip(targets, predictions, probs)]
    return spark.createDataFrame(rows, "run_id long, fold int, target int, prediction int, probability double")


def test_metrics_example(spark):
    r = E.classification_metrics(preds(spark, [1, 1, 0, 0], [1, 0, 0, 0], [0.9, 0.5, 0.5, 0.1]),
                                 ["run_id", "fold"]).first()
    assert (r.accuracy, r.precision, r.recall) == (0.75, 1.0, 0.5)
    assert math.isclose(r.f1, 2 / 3)


def test_auc_example_and_one_class_fold(spark):
    assert E.roc_auc(preds(spark, [1, 1, 0, 0], [0] * 4, [0.9, 0.5, 0.5, 0.1]), ["run_id", "fold"]).first().roc_auc \
        == 0.875
    assert E.roc_auc(preds(spark, [0, 0], [0, 0], [0.2, 0.3]), ["run_id", "fold"]).first().roc_auc is None


def importances(spark, values):
    rows = [(1, 0, f, i, v) for i, (f, v) in enumerate(values)]
    return spark.createDataFrame(rows, "run_id long, fold int, feature string, feature_pos int, importance double")


def test_equal_importances_fall_back_to_first_five(spark):
    ranked = E.rank_importances(E.mean_feature_importance(importances(spark, [(f"f{i}", 0.125) for i in range(8)])))
    sel = E.select_features(ranked).orderBy("rank").collect()
    assert [r.feature for r in sel] == ["f0", "f1", "f2", "f3", "f4"] and {r.rule for r in sel} == {"top_fallback"}


def test_selection_and_shares(spark):
    # Invented: the importances 1 to 23 (of 276 in all) dealt out over 23 features.
    values = [(f"f{k}", (7 * k % 23 + 1) / 276) for k in range(23)]
    ranked = E.rank_importances(E.mean_feature_importance(importances(spark, values)))
    sel = [r.feature for r in E.select_features(ranked).orderBy("rank").collect()]
    # 13 to 23 are above the mean, 12.
    assert sel == ["f13", "f3", "f16", "f6", "f19", "f9", "f22", "f12", "f2", "f15", "f5"]
    shares = E.importance_shares(ranked).orderBy("position").collect()
    assert [r.label for r in shares][-2:] == ["f22", "Other Features"]
    assert [round(r.share_pct, 1) for r in shares] == [8.3, 8.0, 7.6, 7.2, 6.9, 6.5, 6.2, 49.3]


def test_ranking_ties_and_confidence(spark):
    day = dt.date(2024, 1, 1)
    scores = spark.createDataFrame([(day, "b", 0.8), (day, "a", 0.8), (day, "c", 0.2)],
                                   "run_date date, coin string, probability double")
    assert [r.coin for r in R.rank_predictions(scores).orderBy("rank").collect()] == ["a", "b", "c"]
    st = R.confidence_stats(scores).first()
    assert math.isclose(st.mean, 0.6) and math.isclose(st.std, 0.282843, abs_tol=1e-6)
    rep = R.prediction_report(scores).first()
    assert rep.most_volatile_coin == "a" and [p.coin for p in rep.predictions] == ["a", "b", "c"]


def test_rescoring_replaces_earlier_scores(spark):
    t = dt.datetime(2024, 1, 1, 8, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "a", dt.date(2023, 12, 31), 0.1, 1, t),
         (dt.date(2024, 1, 1), "a", dt.date(2023, 12, 31), 0.9, 1, t + dt.timedelta(hours=2)),
         (dt.date(2024, 1, 1), "a", dt.date(2023, 12, 31), 0.9, 1, t + dt.timedelta(hours=2))],
        "run_date date, coin string, bar_date date, probability double, model_run long, scored_at timestamp")
    assert [r.probability for r in R.current_scores(log).collect()] == [0.9]


@pytest.mark.parametrize("today,want", [("2024-01-01", "2024-01-01"), ("2024-01-02", "2024-01-03")])
def test_latest_report(spark, today, want):
    reports = spark.createDataFrame([("2024-01-01",), ("2024-01-03",)], "prediction_date string")
    assert R.latest_report(reports, today).first().prediction_date == want


def test_reports_round_trip_as_json(spark, scratch):
    from candlewick.plans import report_jobs
    day = dt.date(2024, 1, 1)
    scores = spark.createDataFrame([(day, "b", 0.8), (day, "a", 0.3)], "run_date date, coin string, probability double")
    report = R.prediction_report(scores)
    report_jobs.write_reports(report, f"{scratch}/r")
    back = report_jobs.read_reports(spark, f"{scratch}/r").collect()
    assert back == report.collect()
    docs = [p for p in os.listdir(f"{scratch}/r/commit=0/prediction_date=2024-01-01") if p.endswith(".json")]
    assert len(docs) == 1
    json.loads(open(f"{scratch}/r/commit=0/prediction_date=2024-01-01/{docs[0]}").readline())
