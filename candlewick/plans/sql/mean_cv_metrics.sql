-- mean_cv_metrics: expected result in DuckDB SQL over the input tables.
WITH m AS (
    SELECT run_id, fold, count(*) AS rows,
           count(*) FILTER (WHERE target = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE target = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE target = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE target = 1 AND prediction = 0) AS fn
    FROM cv_predictions GROUP BY 1, 2
),
m2 AS (
    SELECT run_id, fold, rows,
           coalesce((tp + tn) / nullif(rows, 0), 0) AS accuracy,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall
    FROM m
),
cm AS (
    SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m2
),
pp AS (SELECT run_id, fold, probability FROM cv_predictions WHERE target = 1),
np AS (SELECT run_id, fold, probability FROM cv_predictions WHERE target = 0),
cnt AS (
    SELECT run_id, fold, count(*) FILTER (WHERE target = 1) AS positives, count(*) FILTER (WHERE target = 0) AS negatives
    FROM cv_predictions GROUP BY 1, 2
),
wins AS (
    SELECT pp.run_id, pp.fold,
           sum(CASE WHEN pp.probability > np.probability THEN 1.0 WHEN pp.probability = np.probability THEN 0.5 ELSE 0.0 END) AS w
    FROM pp JOIN np ON pp.run_id = np.run_id AND pp.fold = np.fold GROUP BY 1, 2
),
auc AS (
    SELECT cnt.run_id, cnt.fold, cnt.positives, cnt.negatives,
           CASE WHEN cnt.positives > 0 AND cnt.negatives > 0 THEN wins.w / (cnt.positives * cnt.negatives) END AS roc_auc
    FROM cnt LEFT JOIN wins ON wins.run_id = cnt.run_id AND wins.fold = cnt.fold
)
SELECT cm.run_id, CAST(count(*) AS INTEGER) AS folds, avg(accuracy) AS mean_accuracy, avg(precision) AS mean_precision,
       avg(recall) AS mean_recall, avg(f1) AS mean_f1, avg(roc_auc) AS mean_roc_auc
FROM cm JOIN auc ON auc.run_id = cm.run_id AND auc.fold = cm.fold GROUP BY cm.run_id
