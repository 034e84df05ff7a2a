-- confidence_stats: expected result in DuckDB SQL over the input tables.
WITH cur AS (
    SELECT run_date, coin, arg_max(probability, scored_at) AS probability FROM score_log GROUP BY 1, 2
)
SELECT run_date, count(*) AS coins, avg(probability) AS mean, min(probability) AS min, max(probability) AS max,
       stddev_pop(probability) AS std
FROM cur GROUP BY run_date
