-- restrict_to_universe: expected result in DuckDB SQL over the input tables.
SELECT c.coin, c.timestamp_ms, c.open, c.high, c.low, c.close, c.seq, c.batch_id, c.ingested_at
FROM candles c JOIN assets a ON a.coin = c.coin AND a.in_universe
WHERE c.timestamp_ms <= 1782864000000
  AND c.timestamp_ms > 1782864000000 - CAST(coalesce(a.lookback_days, 180) AS BIGINT) * 86400000
