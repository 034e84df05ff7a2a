-- classification_metrics: expected result in DuckDB SQL over the input tables.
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
)
SELECT run_id, fold, rows, accuracy, precision, recall, f1 FROM cm
