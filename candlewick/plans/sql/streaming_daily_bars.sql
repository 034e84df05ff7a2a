-- streaming_daily_bars: expected result in DuckDB SQL over the input tables.
WITH per AS (SELECT ingested_at, max(timestamp_ms) AS mx FROM candles GROUP BY ingested_at),
prior AS (
    SELECT ingested_at, max(mx) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM per
),
flagged AS (SELECT c.*, p.m FROM candles c JOIN prior p ON p.ingested_at = c.ingested_at),
kept AS (
    SELECT * FROM flagged
    WHERE NOT coalesce(timestamp_ms < m - 172800000, false) AND timestamp_ms >= 1000000000000
),
cur AS (
    SELECT coin, timestamp_ms,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM kept
    QUALIFY row_number() OVER (PARTITION BY coin, timestamp_ms ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT coin, CAST(DATE '1970-01-01' + CAST(floor(timestamp_ms / 86400000) AS INTEGER) AS DATE) AS date,
       arg_min(open, timestamp_ms) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, timestamp_ms) FILTER (WHERE close IS NOT NULL) AS close,
       count(DISTINCT timestamp_ms) AS candles
FROM cur GROUP BY 1, 2
