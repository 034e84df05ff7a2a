-- bar_spacing_audit: expected result in DuckDB SQL over the input tables.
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
g AS (SELECT coin, date, date - lag(date) OVER (PARTITION BY coin ORDER BY date) AS gap FROM bars)
SELECT coin, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
       CAST((max(date) - min(date)) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY coin
