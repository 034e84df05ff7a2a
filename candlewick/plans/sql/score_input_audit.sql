-- score_input_audit: expected result in DuckDB SQL over the input tables.
WITH scores AS (
    SELECT run_date, coin, arg_max(bar_date, scored_at) AS bar_date, max(scored_at) AS scored_at FROM score_log GROUP BY 1, 2
),
behind AS (
    SELECT s.run_date, s.scored_at, c.* FROM scores s JOIN candles c ON c.coin = s.coin
        AND s.bar_date = CAST(DATE '1970-01-01' + CAST(floor(c.timestamp_ms / 86400000) AS INTEGER) AS DATE)
    WHERE c.timestamp_ms >= 1000000000000
),
versions AS (
    SELECT 'final' AS side, * FROM behind UNION ALL SELECT 'known', * FROM behind WHERE ingested_at <= scored_at
),
cur AS (
    SELECT side, run_date, coin, timestamp_ms,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY side, run_date, coin, timestamp_ms ORDER BY ingested_at DESC, batch_id DESC) = 1
),
bars AS (
    SELECT side, run_date, coin, count(*) AS candles, arg_min(open, timestamp_ms) FILTER (WHERE open IS NOT NULL) AS open,
           max(high) AS high, min(low) AS low, arg_max(close, timestamp_ms) FILTER (WHERE close IS NOT NULL) AS close
    FROM cur GROUP BY ALL
)
SELECT s.run_date, s.coin, s.bar_date, coalesce(k.candles, 0) AS known_candles, coalesce(f.candles, 0) AS final_candles,
       CASE WHEN k.open <> 0 THEN (k.high - k.low) / k.open * 100 END AS known_volatility,
       CASE WHEN f.open <> 0 THEN (f.high - f.low) / f.open * 100 END AS final_volatility,
       k.open IS DISTINCT FROM f.open OR k.high IS DISTINCT FROM f.high
           OR k.low IS DISTINCT FROM f.low OR k.close IS DISTINCT FROM f.close AS restated
FROM scores s
LEFT JOIN bars k ON k.side = 'known' AND k.run_date = s.run_date AND k.coin = s.coin
LEFT JOIN bars f ON f.side = 'final' AND f.run_date = s.run_date AND f.coin = s.coin
