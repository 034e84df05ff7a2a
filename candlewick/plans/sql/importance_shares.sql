-- importance_shares: expected result in DuckDB SQL over the input tables.
WITH mi AS (
    SELECT run_id, feature, CAST(min(feature_pos) AS INTEGER) AS feature_pos, avg(importance) AS importance
    FROM fold_importances GROUP BY 1, 2
),
ri AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature_pos ASC) AS rank FROM mi
),
lab AS (
    SELECT run_id, least(rank, 8) AS position, CASE WHEN rank <= 7 THEN feature ELSE 'Other Features' END AS label, importance
    FROM ri
),
g AS (SELECT run_id, position, label, sum(importance) AS importance FROM lab GROUP BY 1, 2, 3)
SELECT run_id, CAST(position AS INTEGER) AS position, label, importance,
       importance / nullif(sum(importance) OVER (PARTITION BY run_id), 0) * 100 AS share_pct
FROM g
