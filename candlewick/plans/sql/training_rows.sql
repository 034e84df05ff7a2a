-- training_rows: expected result in DuckDB SQL over the input tables.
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
agg AS (SELECT count(*) AS n, count(coin) AS c_coin, count(date) AS c_date, count(return_pct) AS c_return_pct, count(ret_std_3d) AS c_ret_std_3d, count(ma_5d) AS c_ma_5d, count(ma_10d) AS c_ma_10d, count(rsi_14d) AS c_rsi_14d, count(volatility_1d) AS c_volatility_1d, count(volatility_3d) AS c_volatility_3d, count(volatility_7d) AS c_volatility_7d, count(bb_width) AS c_bb_width, count(bb_pos) AS c_bb_pos, count(mom_5d) AS c_mom_5d, count(mom_10d) AS c_mom_10d, count(macd) AS c_macd, count(macd_signal) AS c_macd_signal, count(macd_diff) AS c_macd_diff, count(realized_vol_5d) AS c_realized_vol_5d, count(realized_vol_10d) AS c_realized_vol_10d, count(realized_vol_30d) AS c_realized_vol_30d, count(ewm_vol_5d) AS c_ewm_vol_5d, count(ewm_vol_10d) AS c_ewm_vol_10d, count(ewm_vol_30d) AS c_ewm_vol_30d, count(vol_of_vol_10d) AS c_vol_of_vol_10d, count(parkinson_vol) AS c_parkinson_vol, count(target) AS c_target FROM filled),
shares AS (
    SELECT 'coin' AS "column", 0 AS pos, CASE WHEN n > 0 THEN (n - c_coin) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'date' AS "column", 1 AS pos, CASE WHEN n > 0 THEN (n - c_date) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'return_pct' AS "column", 2 AS pos, CASE WHEN n > 0 THEN (n - c_return_pct) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'ret_std_3d' AS "column", 3 AS pos, CASE WHEN n > 0 THEN (n - c_ret_std_3d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'ma_5d' AS "column", 4 AS pos, CASE WHEN n > 0 THEN (n - c_ma_5d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'ma_10d' AS "column", 5 AS pos, CASE WHEN n > 0 THEN (n - c_ma_10d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'rsi_14d' AS "column", 6 AS pos, CASE WHEN n > 0 THEN (n - c_rsi_14d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'volatility_1d' AS "column", 7 AS pos, CASE WHEN n > 0 THEN (n - c_volatility_1d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'volatility_3d' AS "column", 8 AS pos, CASE WHEN n > 0 THEN (n - c_volatility_3d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'volatility_7d' AS "column", 9 AS pos, CASE WHEN n > 0 THEN (n - c_volatility_7d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'bb_width' AS "column", 10 AS pos, CASE WHEN n > 0 THEN (n - c_bb_width) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'bb_pos' AS "column", 11 AS pos, CASE WHEN n > 0 THEN (n - c_bb_pos) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'mom_5d' AS "column", 12 AS pos, CASE WHEN n > 0 THEN (n - c_mom_5d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'mom_10d' AS "column", 13 AS pos, CASE WHEN n > 0 THEN (n - c_mom_10d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'macd' AS "column", 14 AS pos, CASE WHEN n > 0 THEN (n - c_macd) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'macd_signal' AS "column", 15 AS pos, CASE WHEN n > 0 THEN (n - c_macd_signal) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'macd_diff' AS "column", 16 AS pos, CASE WHEN n > 0 THEN (n - c_macd_diff) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'realized_vol_5d' AS "column", 17 AS pos, CASE WHEN n > 0 THEN (n - c_realized_vol_5d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'realized_vol_10d' AS "column", 18 AS pos, CASE WHEN n > 0 THEN (n - c_realized_vol_10d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'realized_vol_30d' AS "column", 19 AS pos, CASE WHEN n > 0 THEN (n - c_realized_vol_30d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'ewm_vol_5d' AS "column", 20 AS pos, CASE WHEN n > 0 THEN (n - c_ewm_vol_5d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'ewm_vol_10d' AS "column", 21 AS pos, CASE WHEN n > 0 THEN (n - c_ewm_vol_10d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'ewm_vol_30d' AS "column", 22 AS pos, CASE WHEN n > 0 THEN (n - c_ewm_vol_30d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'vol_of_vol_10d' AS "column", 23 AS pos, CASE WHEN n > 0 THEN (n - c_vol_of_vol_10d) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'parkinson_vol' AS "column", 24 AS pos, CASE WHEN n > 0 THEN (n - c_parkinson_vol) / n END AS null_share FROM agg
    UNION ALL
    SELECT 'target' AS "column", 25 AS pos, CASE WHEN n > 0 THEN (n - c_target) / n END AS null_share FROM agg
),
kept AS (SELECT "column", pos, null_share, coalesce(null_share < 1 AND null_share <= 0.5, false) AS kept FROM shares),
train AS (
    SELECT * FROM filled WHERE target IS NOT NULL
      AND (return_pct IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'return_pct'))
      AND (ret_std_3d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'ret_std_3d'))
      AND (ma_5d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'ma_5d'))
      AND (ma_10d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'ma_10d'))
      AND (rsi_14d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'rsi_14d'))
      AND (volatility_1d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'volatility_1d'))
      AND (volatility_3d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'volatility_3d'))
      AND (volatility_7d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'volatility_7d'))
      AND (bb_width IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'bb_width'))
      AND (bb_pos IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'bb_pos'))
      AND (mom_5d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'mom_5d'))
      AND (mom_10d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'mom_10d'))
      AND (macd IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'macd'))
      AND (macd_signal IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'macd_signal'))
      AND (macd_diff IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'macd_diff'))
      AND (realized_vol_5d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'realized_vol_5d'))
      AND (realized_vol_10d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'realized_vol_10d'))
      AND (realized_vol_30d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'realized_vol_30d'))
      AND (ewm_vol_5d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'ewm_vol_5d'))
      AND (ewm_vol_10d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'ewm_vol_10d'))
      AND (ewm_vol_30d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'ewm_vol_30d'))
      AND (vol_of_vol_10d IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'vol_of_vol_10d'))
      AND (parkinson_vol IS NOT NULL OR NOT (SELECT kept FROM kept WHERE "column" = 'parkinson_vol'))
),
tlong AS (
    SELECT coin, date, 'return_pct' AS feature, 0 AS pos, return_pct AS value FROM train
    UNION ALL
    SELECT coin, date, 'ret_std_3d' AS feature, 1 AS pos, ret_std_3d AS value FROM train
    UNION ALL
    SELECT coin, date, 'ma_5d' AS feature, 2 AS pos, ma_5d AS value FROM train
    UNION ALL
    SELECT coin, date, 'ma_10d' AS feature, 3 AS pos, ma_10d AS value FROM train
    UNION ALL
    SELECT coin, date, 'rsi_14d' AS feature, 4 AS pos, rsi_14d AS value FROM train
    UNION ALL
    SELECT coin, date, 'volatility_1d' AS feature, 5 AS pos, volatility_1d AS value FROM train
    UNION ALL
    SELECT coin, date, 'volatility_3d' AS feature, 6 AS pos, volatility_3d AS value FROM train
    UNION ALL
    SELECT coin, date, 'volatility_7d' AS feature, 7 AS pos, volatility_7d AS value FROM train
    UNION ALL
    SELECT coin, date, 'bb_width' AS feature, 8 AS pos, bb_width AS value FROM train
    UNION ALL
    SELECT coin, date, 'bb_pos' AS feature, 9 AS pos, bb_pos AS value FROM train
    UNION ALL
    SELECT coin, date, 'mom_5d' AS feature, 10 AS pos, mom_5d AS value FROM train
    UNION ALL
    SELECT coin, date, 'mom_10d' AS feature, 11 AS pos, mom_10d AS value FROM train
    UNION ALL
    SELECT coin, date, 'macd' AS feature, 12 AS pos, macd AS value FROM train
    UNION ALL
    SELECT coin, date, 'macd_signal' AS feature, 13 AS pos, macd_signal AS value FROM train
    UNION ALL
    SELECT coin, date, 'macd_diff' AS feature, 14 AS pos, macd_diff AS value FROM train
    UNION ALL
    SELECT coin, date, 'realized_vol_5d' AS feature, 15 AS pos, realized_vol_5d AS value FROM train
    UNION ALL
    SELECT coin, date, 'realized_vol_10d' AS feature, 16 AS pos, realized_vol_10d AS value FROM train
    UNION ALL
    SELECT coin, date, 'realized_vol_30d' AS feature, 17 AS pos, realized_vol_30d AS value FROM train
    UNION ALL
    SELECT coin, date, 'ewm_vol_5d' AS feature, 18 AS pos, ewm_vol_5d AS value FROM train
    UNION ALL
    SELECT coin, date, 'ewm_vol_10d' AS feature, 19 AS pos, ewm_vol_10d AS value FROM train
    UNION ALL
    SELECT coin, date, 'ewm_vol_30d' AS feature, 20 AS pos, ewm_vol_30d AS value FROM train
    UNION ALL
    SELECT coin, date, 'vol_of_vol_10d' AS feature, 21 AS pos, vol_of_vol_10d AS value FROM train
    UNION ALL
    SELECT coin, date, 'parkinson_vol' AS feature, 22 AS pos, parkinson_vol AS value FROM train
),
tk AS (SELECT tlong.* FROM tlong JOIN kept ON kept."column" = tlong.feature AND kept.kept),
ranges AS (SELECT feature, min(pos) AS pos, min(value) AS min, max(value) AS max FROM tk GROUP BY feature),
kept_names AS (SELECT list("column" ORDER BY pos) AS names FROM kept WHERE kept AND pos BETWEEN 2 AND 24)
SELECT coin, date, target,
       map_from_entries(list_filter(list_zip(['return_pct', 'ret_std_3d', 'ma_5d', 'ma_10d', 'rsi_14d', 'volatility_1d', 'volatility_3d', 'volatility_7d', 'bb_width', 'bb_pos', 'mom_5d', 'mom_10d', 'macd', 'macd_signal', 'macd_diff', 'realized_vol_5d', 'realized_vol_10d', 'realized_vol_30d', 'ewm_vol_5d', 'ewm_vol_10d', 'ewm_vol_30d', 'vol_of_vol_10d', 'parkinson_vol'], [CASE WHEN (SELECT kept FROM kept WHERE "column" = 'return_pct') THEN return_pct END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'ret_std_3d') THEN ret_std_3d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'ma_5d') THEN ma_5d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'ma_10d') THEN ma_10d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'rsi_14d') THEN rsi_14d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'volatility_1d') THEN volatility_1d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'volatility_3d') THEN volatility_3d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'volatility_7d') THEN volatility_7d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'bb_width') THEN bb_width END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'bb_pos') THEN bb_pos END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'mom_5d') THEN mom_5d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'mom_10d') THEN mom_10d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'macd') THEN macd END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'macd_signal') THEN macd_signal END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'macd_diff') THEN macd_diff END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'realized_vol_5d') THEN realized_vol_5d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'realized_vol_10d') THEN realized_vol_10d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'realized_vol_30d') THEN realized_vol_30d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'ewm_vol_5d') THEN ewm_vol_5d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'ewm_vol_10d') THEN ewm_vol_10d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'ewm_vol_30d') THEN ewm_vol_30d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'vol_of_vol_10d') THEN vol_of_vol_10d END, CASE WHEN (SELECT kept FROM kept WHERE "column" = 'parkinson_vol') THEN parkinson_vol END]), lambda e: list_contains(kept_names.names, e[1])))
           AS features
FROM train CROSS JOIN kept_names
