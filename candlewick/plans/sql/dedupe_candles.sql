-- dedupe_candles: expected result in DuckDB SQL over the input tables.
SELECT DISTINCT coin, timestamp_ms, open, high, low, close, seq, batch_id, ingested_at FROM candles
