-- prediction_report: expected result in DuckDB SQL over the input tables.
WITH cur AS (
    SELECT run_date, coin, arg_max(probability, scored_at) AS probability FROM score_log GROUP BY 1, 2
)
SELECT strftime(run_date, '%Y-%m-%d') AS prediction_date,
       (list(coin ORDER BY round(probability, 6) DESC, coin ASC))[1] AS most_volatile_coin,
       list(struct_pack(coin := coin, volatility_probability := round(probability, 6))
            ORDER BY round(probability, 6) DESC, coin ASC) AS predictions,
       struct_pack(mean := avg(probability), min := min(probability), max := max(probability),
                   std := stddev_pop(probability)) AS confidence_stats,
       'spark-mllib-gbt' AS model_type
FROM cur GROUP BY run_date
