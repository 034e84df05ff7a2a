-- select_features: expected result in DuckDB SQL over the input tables.
WITH mi AS (
    SELECT run_id, feature, CAST(min(feature_pos) AS INTEGER) AS feature_pos, avg(importance) AS importance
    FROM fold_importances GROUP BY 1, 2
),
ri AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature_pos ASC) AS rank FROM mi
),
s AS (
    SELECT *, avg(importance) OVER (PARTITION BY run_id) AS mean_imp
    FROM ri
),
a AS (SELECT *, sum(CASE WHEN importance > mean_imp THEN 1 ELSE 0 END) OVER (PARTITION BY run_id) AS above FROM s)
SELECT run_id, feature, importance, CASE WHEN above > 0 THEN 'above_mean' ELSE 'top_fallback' END AS rule
FROM a WHERE (above > 0 AND importance > mean_imp) OR (above = 0 AND rank <= 5)
