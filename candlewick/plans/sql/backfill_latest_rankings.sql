-- backfill_latest_rankings: expected result in DuckDB SQL over the input tables.
WITH cur AS (
    SELECT coin, timestamp_ms, seq,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM (
        SELECT *, row_number() OVER (PARTITION BY coin, timestamp_ms ORDER BY ingested_at DESC, batch_id DESC) AS rn
        FROM candles WHERE timestamp_ms >= 1000000000000
    ) WHERE rn = 1
),
bars AS (
    SELECT coin, CAST(DATE '1970-01-01' + CAST(floor(timestamp_ms / 86400000) AS INTEGER) AS DATE) AS date,
           arg_min(open, timestamp_ms) FILTER (WHERE open IS NOT NULL) AS open,
           max(high) AS high,
           min(low) AS low,
           arg_max(close, timestamp_ms) FILTER (WHERE close IS NOT NULL) AS close
    FROM cur GROUP BY 1, 2
),
b1 AS (
    SELECT *,
           (close - open) / nullif(open, 0) * 100 AS return_pct,
           (high - low) / nullif(open, 0) * 100 AS volatility_1d,
           CASE WHEN high > 0 AND low > 0 THEN abs(ln(high / low)) * sqrt(365 / (4 * ln(2))) END AS parkinson_vol,
           lag(close) OVER (PARTITION BY coin ORDER BY date) AS prev_close
    FROM bars
),
b2 AS (
    SELECT *, CASE WHEN close > 0 AND prev_close > 0 THEN ln(close / prev_close) END AS log_return
    FROM b1
),
rv AS (
    SELECT coin, date, CASE WHEN count(log_return) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN stddev_samp(log_return) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END * sqrt(365) AS realized_vol_5d FROM b2
),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM rv),
days AS (SELECT CAST(d AS DATE) AS as_of FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)),
coins AS (SELECT DISTINCT coin FROM rv),
grid AS (SELECT days.as_of, coins.coin FROM days CROSS JOIN coins),
j AS (SELECT g.as_of, g.coin, r.date, r.realized_vol_5d FROM grid g ASOF JOIN rv r ON g.coin = r.coin AND g.as_of >= r.date)
SELECT as_of, coin, date, realized_vol_5d,
       CAST(row_number() OVER (PARTITION BY as_of ORDER BY realized_vol_5d DESC NULLS LAST, coin ASC) AS INTEGER) AS rank
FROM j
