-- align_features: expected result in DuckDB SQL over the input tables.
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
s1 AS (
    SELECT *,
           row_number() OVER (PARTITION BY coin ORDER BY date) AS rn,
           max(CASE WHEN close IS NOT NULL THEN rn_base END) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_obs,
           last_value(close IGNORE NULLS) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fc,
           count(log_return) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_lr,
           lead(volatility_1d) OVER (PARTITION BY coin ORDER BY date) AS next_volatility,
           CASE WHEN count(return_pct) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN stddev_samp(return_pct) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS ret_std_3d,
           CASE WHEN count(close) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN avg(close) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS ma_5d,
           CASE WHEN count(close) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN avg(close) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS ma_10d,
           CASE WHEN count(volatility_1d) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 THEN avg(volatility_1d) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS volatility_3d,
           CASE WHEN count(volatility_1d) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN avg(volatility_1d) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS volatility_7d,
           CASE WHEN count(close) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN avg(close) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS bb_m,
           CASE WHEN count(close) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN stddev_samp(close) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS bb_s,
           CASE WHEN count(log_return) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5 THEN stddev_samp(log_return) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END * sqrt(365) AS realized_vol_5d,
           CASE WHEN count(log_return) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN stddev_samp(log_return) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END * sqrt(365) AS realized_vol_10d,
           CASE WHEN count(log_return) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp(log_return) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END * sqrt(365) AS realized_vol_30d
    FROM (SELECT *, row_number() OVER (PARTITION BY coin ORDER BY date) AS rn_base FROM b2)
),
s2 AS (
    SELECT *,
           CASE WHEN close - prev_close > 0 THEN close - prev_close ELSE 0 END AS gain,
           CASE WHEN close - prev_close < 0 THEN prev_close - close ELSE 0 END AS loss,
           CASE WHEN count(realized_vol_5d) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10 THEN stddev_samp(realized_vol_5d) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS vol_of_vol_10d,
           (fc / nullif(lag(fc, 5) OVER (PARTITION BY coin ORDER BY date), 0) - 1) * 100 AS mom_5d,
           (fc / nullif(lag(fc, 10) OVER (PARTITION BY coin ORDER BY date), 0) - 1) * 100 AS mom_10d,
           4 * bb_s / nullif(bb_m, 0) AS bb_width,
           (close - (bb_m - 2 * bb_s)) / nullif(4 * bb_s, 0) AS bb_pos,
           close IS NOT NULL AND prev_obs IS NULL AS first_close,
           CASE WHEN close IS NOT NULL AND prev_obs IS NOT NULL
                THEN ln(1 + 0.15384615384615385 * exp((rn - prev_obs) * 0.1670540846631662)) ELSE 0 END AS inc12,
           CASE WHEN close IS NOT NULL AND prev_obs IS NOT NULL
                THEN ln(1 + 0.07407407407407407 * exp((rn - prev_obs) * 0.07696104113612832)) ELSE 0 END AS inc26
    FROM s1
),
s3 AS (
    SELECT *,
           CASE WHEN count(*) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
                THEN 100 * avg(gain) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
                     / nullif(avg(gain) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
                              + avg(loss) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0)
           END AS rsi_14d,
           sum(inc12) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c12,
           sum(inc26) OVER (PARTITION BY coin ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c26,
           CASE WHEN close IS NULL THEN 0 WHEN prev_obs IS NULL THEN close ELSE (1 - exp(-inc12)) * close END AS u12,
           CASE WHEN close IS NULL THEN 0 WHEN prev_obs IS NULL THEN close ELSE (1 - exp(-inc26)) * close END AS u26
    FROM s2
),
-- Recursive averages in closed form: each bar against every earlier bar of its coin.
e1 AS (
    SELECT t.coin, t.date,
           sum(exp(j.c12 - t.c12) * j.u12) AS s12,
           sum(exp(j.c26 - t.c26) * j.u26) AS s26,
           sum(CASE WHEN j.log_return IS NOT NULL THEN exp(-0.4054651081081643 * (t.rn - j.rn)) ELSE 0 END) AS w5,
           sum(CASE WHEN j.log_return IS NOT NULL THEN exp(-2 * 0.4054651081081643 * (t.rn - j.rn)) ELSE 0 END) AS ww5,
           sum(coalesce(exp(-0.4054651081081643 * (t.rn - j.rn)) * j.log_return, 0)) AS a5,
           sum(coalesce(exp(-0.4054651081081643 * (t.rn - j.rn)) * j.log_return * j.log_return, 0)) AS b5, sum(CASE WHEN j.log_return IS NOT NULL THEN exp(-0.20067069546215124 * (t.rn - j.rn)) ELSE 0 END) AS w10,
           sum(CASE WHEN j.log_return IS NOT NULL THEN exp(-2 * 0.20067069546215124 * (t.rn - j.rn)) ELSE 0 END) AS ww10,
           sum(coalesce(exp(-0.20067069546215124 * (t.rn - j.rn)) * j.log_return, 0)) AS a10,
           sum(coalesce(exp(-0.20067069546215124 * (t.rn - j.rn)) * j.log_return * j.log_return, 0)) AS b10, sum(CASE WHEN j.log_return IS NOT NULL THEN exp(-0.06669137449867216 * (t.rn - j.rn)) ELSE 0 END) AS w30,
           sum(CASE WHEN j.log_return IS NOT NULL THEN exp(-2 * 0.06669137449867216 * (t.rn - j.rn)) ELSE 0 END) AS ww30,
           sum(coalesce(exp(-0.06669137449867216 * (t.rn - j.rn)) * j.log_return, 0)) AS a30,
           sum(coalesce(exp(-0.06669137449867216 * (t.rn - j.rn)) * j.log_return * j.log_return, 0)) AS b30
    FROM s3 t JOIN s3 j ON j.coin = t.coin AND j.rn <= t.rn
    GROUP BY t.coin, t.date
),
s4 AS (
    SELECT s3.*,
           CASE WHEN s3.fc IS NOT NULL THEN e1.s12 END AS ema_12,
           CASE WHEN s3.fc IS NOT NULL THEN e1.s26 END AS ema_26,
           CASE WHEN s3.fc IS NOT NULL THEN e1.s12 - e1.s26 END AS macd,
           CASE WHEN s3.n_lr >= 2 THEN sqrt(greatest((e1.w5 * e1.b5 - e1.a5 * e1.a5) / nullif(e1.w5 * e1.w5 - e1.ww5, 0), 0) * 365) END AS ewm_vol_5d, CASE WHEN s3.n_lr >= 2 THEN sqrt(greatest((e1.w10 * e1.b10 - e1.a10 * e1.a10) / nullif(e1.w10 * e1.w10 - e1.ww10, 0), 0) * 365) END AS ewm_vol_10d, CASE WHEN s3.n_lr >= 2 THEN sqrt(greatest((e1.w30 * e1.b30 - e1.a30 * e1.a30) / nullif(e1.w30 * e1.w30 - e1.ww30, 0), 0) * 365) END AS ewm_vol_30d
    FROM s3 JOIN e1 ON e1.coin = s3.coin AND e1.date = s3.date
),
s5 AS (
    SELECT *, CASE WHEN macd IS NULL THEN 0 WHEN first_close THEN macd ELSE 0.2 * macd END AS u9 FROM s4
),
e2 AS (
    SELECT t.coin, t.date, sum(exp(-0.2231435513142097 * (t.rn - j.rn)) * j.u9) AS s9
    FROM s5 t JOIN s5 j ON j.coin = t.coin AND j.rn <= t.rn
    GROUP BY t.coin, t.date
),
ind AS (
    SELECT s5.*, CASE WHEN s5.macd IS NOT NULL THEN e2.s9 END AS macd_signal,
           s5.macd - CASE WHEN s5.macd IS NOT NULL THEN e2.s9 END AS macd_diff
    FROM s5 JOIN e2 ON e2.coin = s5.coin AND e2.date = s5.date
),
vals AS (
    SELECT coin, next_volatility AS x,
           row_number() OVER (PARTITION BY coin ORDER BY next_volatility) - 1 AS pos,
           count(*) OVER (PARTITION BY coin) AS n
    FROM ind WHERE next_volatility IS NOT NULL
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
    SELECT ind.*,
           CAST(CASE WHEN ind.next_volatility IS NULL OR coalesce(ne.edges, 0) <= 1 THEN NULL
                ELSE greatest((SELECT count(*) FROM de WHERE de.coin = ind.coin AND de.e < ind.next_volatility) - 1, 0)
                END AS INTEGER) AS volatility_rank
    FROM ind LEFT JOIN ne ON ne.coin = ind.coin
),
labelled AS (SELECT *, CAST(CASE WHEN volatility_rank >= 8 THEN 1 ELSE 0 END AS INTEGER) AS target FROM ranked),
warm AS (SELECT * FROM labelled WHERE return_pct IS NOT NULL AND volatility_1d IS NOT NULL AND ma_5d IS NOT NULL),
meds AS (SELECT median(ret_std_3d) AS m_ret_std_3d, median(volatility_3d) AS m_volatility_3d, median(volatility_7d) AS m_volatility_7d, median(bb_width) AS m_bb_width, median(realized_vol_5d) AS m_realized_vol_5d, median(realized_vol_10d) AS m_realized_vol_10d, median(realized_vol_30d) AS m_realized_vol_30d, median(ewm_vol_5d) AS m_ewm_vol_5d, median(ewm_vol_10d) AS m_ewm_vol_10d, median(ewm_vol_30d) AS m_ewm_vol_30d, median(vol_of_vol_10d) AS m_vol_of_vol_10d, median(parkinson_vol) AS m_parkinson_vol FROM warm),
filled AS (
    SELECT warm.coin, warm.date,
           warm.return_pct AS return_pct, coalesce(warm.ret_std_3d, meds.m_ret_std_3d) AS ret_std_3d, warm.ma_5d AS ma_5d, coalesce(warm.ma_10d, warm.ma_5d) AS ma_10d, coalesce(warm.rsi_14d, 50) AS rsi_14d, warm.volatility_1d AS volatility_1d, coalesce(warm.volatility_3d, meds.m_volatility_3d) AS volatility_3d, coalesce(warm.volatility_7d, meds.m_volatility_7d) AS volatility_7d, coalesce(warm.bb_width, meds.m_bb_width) AS bb_width, coalesce(warm.bb_pos, 0.5) AS bb_pos, coalesce(warm.mom_5d, 0) AS mom_5d, coalesce(warm.mom_10d, 0) AS mom_10d, coalesce(warm.macd, 0) AS macd, coalesce(warm.macd_signal, 0) AS macd_signal, coalesce(warm.macd_diff, 0) AS macd_diff, coalesce(warm.realized_vol_5d, meds.m_realized_vol_5d) AS realized_vol_5d, coalesce(warm.realized_vol_10d, meds.m_realized_vol_10d) AS realized_vol_10d, coalesce(warm.realized_vol_30d, meds.m_realized_vol_30d) AS realized_vol_30d, coalesce(warm.ewm_vol_5d, meds.m_ewm_vol_5d) AS ewm_vol_5d, coalesce(warm.ewm_vol_10d, meds.m_ewm_vol_10d) AS ewm_vol_10d, coalesce(warm.ewm_vol_30d, meds.m_ewm_vol_30d) AS ewm_vol_30d, coalesce(warm.vol_of_vol_10d, meds.m_vol_of_vol_10d) AS vol_of_vol_10d, coalesce(warm.parkinson_vol, meds.m_parkinson_vol) AS parkinson_vol,
           warm.target
    FROM warm CROSS JOIN meds
),
latest AS (SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY coin ORDER BY date DESC) = 1)
SELECT coin, date, CAST(0 AS INTEGER) AS position, 'return_pct' AS feature, CAST(coalesce(return_pct, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(1 AS INTEGER) AS position, 'ret_std_3d' AS feature, CAST(coalesce(ret_std_3d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(2 AS INTEGER) AS position, 'ma_5d' AS feature, CAST(coalesce(ma_5d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(3 AS INTEGER) AS position, 'ma_10d' AS feature, CAST(coalesce(ma_10d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(4 AS INTEGER) AS position, 'rsi_14d' AS feature, CAST(coalesce(rsi_14d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(5 AS INTEGER) AS position, 'volatility_1d' AS feature, CAST(coalesce(volatility_1d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(6 AS INTEGER) AS position, 'volatility_3d' AS feature, CAST(coalesce(volatility_3d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(7 AS INTEGER) AS position, 'volatility_7d' AS feature, CAST(coalesce(volatility_7d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(8 AS INTEGER) AS position, 'bb_width' AS feature, CAST(coalesce(bb_width, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(9 AS INTEGER) AS position, 'bb_pos' AS feature, CAST(coalesce(bb_pos, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(10 AS INTEGER) AS position, 'mom_5d' AS feature, CAST(coalesce(mom_5d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(11 AS INTEGER) AS position, 'mom_10d' AS feature, CAST(coalesce(mom_10d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(12 AS INTEGER) AS position, 'macd' AS feature, CAST(coalesce(macd, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(13 AS INTEGER) AS position, 'macd_signal' AS feature, CAST(coalesce(macd_signal, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(14 AS INTEGER) AS position, 'macd_diff' AS feature, CAST(coalesce(macd_diff, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(15 AS INTEGER) AS position, 'realized_vol_5d' AS feature, CAST(coalesce(realized_vol_5d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(16 AS INTEGER) AS position, 'realized_vol_10d' AS feature, CAST(coalesce(realized_vol_10d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(17 AS INTEGER) AS position, 'realized_vol_30d' AS feature, CAST(coalesce(realized_vol_30d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(18 AS INTEGER) AS position, 'ewm_vol_5d' AS feature, CAST(coalesce(ewm_vol_5d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(19 AS INTEGER) AS position, 'ewm_vol_10d' AS feature, CAST(coalesce(ewm_vol_10d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(20 AS INTEGER) AS position, 'ewm_vol_30d' AS feature, CAST(coalesce(ewm_vol_30d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(21 AS INTEGER) AS position, 'vol_of_vol_10d' AS feature, CAST(coalesce(vol_of_vol_10d, 0) AS DOUBLE) AS value FROM latest
UNION ALL
SELECT coin, date, CAST(22 AS INTEGER) AS position, 'parkinson_vol' AS feature, CAST(coalesce(parkinson_vol, 0) AS DOUBLE) AS value FROM latest
