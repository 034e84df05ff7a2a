-- bollinger_bands: expected result in DuckDB SQL over the input tables.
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
bb AS (
    SELECT coin, date, close, CASE WHEN count(close) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN avg(close) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS m, CASE WHEN count(close) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN stddev_samp(close) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS s FROM b1
)
SELECT coin, date, m AS bb_middle, m + 2 * s AS bb_upper, m - 2 * s AS bb_lower,
       4 * s / nullif(m, 0) AS bb_width, (close - (m - 2 * s)) / nullif(4 * s, 0) AS bb_pos
FROM bb
