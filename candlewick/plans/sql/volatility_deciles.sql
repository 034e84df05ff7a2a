-- volatility_deciles: expected result in DuckDB SQL over the input tables.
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
b1 AS (
    SELECT *,
           (close - open) / nullif(open, 0) * 100 AS return_pct,
           (high - low) / nullif(open, 0) * 100 AS volatility_1d,
           CASE WHEN high > 0 AND low > 0 THEN abs(ln(high / low)) * sqrt(365 / (4 * ln(2))) END AS parkinson_vol,
           lag(close) OVER (PARTITION BY coin ORDER BY date) AS prev_close
    FROM bars
),
b2 AS (
    SELECT *, CASE WHEN close > 0 AND prev_close > 0 THEN ln(close / prev_close) END AS log_return
    FROM b1
),
nv AS (
    SELECT coin, date, lead(volatility_1d) OVER (PARTITION BY coin ORDER BY date) AS next_volatility FROM b1
),
vals AS (
    SELECT coin, next_volatility AS x,
           row_number() OVER (PARTITION BY coin ORDER BY next_volatility) - 1 AS pos,
           count(*) OVER (PARTITION BY coin) AS n
    FROM nv WHERE next_volatility IS NOT NULL
),
ks AS (SELECT DISTINCT v.coin, v.n, r.range AS k FROM vals v CROSS JOIN range(11) r),
pos AS (SELECT coin, k, (k * (n - 1)) // 10 AS lo, ((k * (n - 1)) % 10) / 10.0 AS frac FROM ks),
edges AS (
    SELECT p.coin, p.k,
           CASE WHEN p.frac = 0 THEN a.x
                WHEN p.frac >= 0.5 THEN b.x - (b.x - a.x) * (1 - p.frac)
                ELSE a.x + (b.x - a.x) * p.frac END AS e
    FROM pos p JOIN vals a ON a.coin = p.coin AND a.pos = p.lo
    LEFT JOIN vals b ON b.coin = p.coin AND b.pos = p.lo + 1
),
de AS (SELECT DISTINCT coin, e FROM edges),
ne AS (SELECT coin, count(*) AS edges FROM de GROUP BY coin),
ranked AS (
    SELECT nv.coin, nv.date, nv.next_volatility,
           CAST(CASE WHEN nv.next_volatility IS NULL OR coalesce(ne.edges, 0) <= 1 THEN NULL
                ELSE greatest((SELECT count(*) FROM de WHERE de.coin = nv.coin AND de.e < nv.next_volatility) - 1, 0)
                END AS INTEGER) AS volatility_rank
    FROM nv LEFT JOIN ne ON ne.coin = nv.coin
)
SELECT coin, date, next_volatility, volatility_rank FROM ranked
