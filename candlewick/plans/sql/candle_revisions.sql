-- candle_revisions: expected result in DuckDB SQL over the input tables.
WITH d AS (SELECT DISTINCT coin, timestamp_ms, batch_id, close, ingested_at FROM candles),
r AS (
    SELECT *,
           row_number() OVER (PARTITION BY coin, timestamp_ms ORDER BY ingested_at ASC, batch_id ASC) AS f,
           row_number() OVER (PARTITION BY coin, timestamp_ms ORDER BY ingested_at DESC, batch_id DESC) AS l,
           count(*) OVER (PARTITION BY coin, timestamp_ms) AS versions
    FROM d
)
SELECT coin, timestamp_ms, max(versions) AS versions,
       max(close) FILTER (WHERE f = 1) AS first_close, max(close) FILTER (WHERE l = 1) AS last_close,
       max(ingested_at) FILTER (WHERE f = 1) AS first_ingested_at, max(ingested_at) FILTER (WHERE l = 1) AS last_ingested_at
FROM r GROUP BY coin, timestamp_ms HAVING max(versions) >= 2
