-- roc_auc: expected result in DuckDB SQL over the input tables.
WITH pp AS (SELECT run_id, fold, probability FROM cv_predictions WHERE target = 1),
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
SELECT run_id, fold, positives, negatives, roc_auc FROM auc
