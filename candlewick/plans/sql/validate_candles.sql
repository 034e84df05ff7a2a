-- validate_candles: expected result in DuckDB SQL over the input tables.
WITH r AS (
    SELECT *,
           CASE WHEN timestamp_ms < 946684800000 OR timestamp_ms > epoch_ms(ingested_at) THEN 'bad_timestamp'
                WHEN open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL THEN 'no_price'
                WHEN coalesce(isnan(open), false) OR coalesce(isnan(high), false)
                     OR coalesce(isnan(low), false) OR coalesce(isnan(close), false) THEN 'nan_price'
                WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false)
                     OR coalesce(low <= 0, false) OR coalesce(close <= 0, false) THEN 'nonpositive_price'
                WHEN coalesce(high < low, false) THEN 'high_below_low'
           END AS reason
    FROM candles
)
SELECT coin, timestamp_ms, open, high, low, close, seq, batch_id, ingested_at, reason FROM r WHERE reason IS NOT NULL
