-- late_candle_audit: expected result in DuckDB SQL over the input tables.
WITH d AS (SELECT DISTINCT * FROM candles WHERE timestamp_ms >= 1000000000000),
x AS (
    SELECT coin, CAST(DATE '1970-01-01' + CAST(floor(timestamp_ms / 86400000) AS INTEGER) AS DATE) AS date,
           epoch_us(ingested_at) - timestamp_ms * 1000 AS delay_us
    FROM d
)
SELECT coin, date, count(*) AS rows, count(*) FILTER (WHERE delay_us > 86400000000) AS late_rows,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM x GROUP BY coin, date
