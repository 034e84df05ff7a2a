-- most_volatile_asset: expected result in DuckDB SQL over the input tables.
WITH cur AS (
    SELECT run_date, coin, arg_max(probability, scored_at) AS probability FROM score_log GROUP BY 1, 2
)
SELECT run_date, coin, round(probability, 6) AS volatility_probability
FROM cur QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY round(probability, 6) DESC, coin ASC) = 1
