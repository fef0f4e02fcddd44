WITH r AS (SELECT coalesce(100.0 * count(*) FILTER (WHERE Class = 1) / NULLIF(count(*), 0), 0.0) AS p FROM card_txn),
     s AS (SELECT coalesce(100.0 * count(*) FILTER (WHERE Class = 1) / NULLIF(count(*), 0), 0.0) AS p FROM (SELECT * FROM synth_txn WHERE run_id = 7001))
SELECT r.p AS real_fraud_pct, s.p AS synth_fraud_pct, abs(s.p - r.p) AS gap_pct FROM r CROSS JOIN s
