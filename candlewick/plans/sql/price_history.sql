-- price_history: expected result in DuckDB SQL over the input tables.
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
h AS (SELECT * FROM (VALUES ('1y', 365), ('30d', 30), ('1d', 1)) v(horizon, days))
SELECT cur.coin, h.horizon, make_timestamp(cur.timestamp_ms * 1000) AS ts, cur.close
FROM cur JOIN assets a ON a.coin = cur.coin AND a.in_universe
CROSS JOIN h
WHERE cur.timestamp_ms <= 1782864000000 AND cur.timestamp_ms > 1782864000000 - CAST(h.days AS BIGINT) * 86400000
