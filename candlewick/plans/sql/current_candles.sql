-- current_candles: expected result in DuckDB SQL over the input tables.
SELECT coin, timestamp_ms, open, high, low, close, seq, batch_id, ingested_at
FROM candles
QUALIFY row_number() OVER (PARTITION BY coin, timestamp_ms ORDER BY ingested_at DESC, batch_id DESC) = 1
