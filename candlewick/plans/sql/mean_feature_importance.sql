-- mean_feature_importance: expected result in DuckDB SQL over the input tables.
WITH mi AS (
    SELECT run_id, feature, CAST(min(feature_pos) AS INTEGER) AS feature_pos, avg(importance) AS importance
    FROM fold_importances GROUP BY 1, 2
),
ri AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature_pos ASC) AS rank FROM mi
)
SELECT run_id, feature, feature_pos, importance FROM mi
