WITH s AS (SELECT * FROM (SELECT * FROM synth_txn WHERE run_id = 7001) WHERE Class IS NOT NULL),
     w AS (SELECT CAST(count(*) FILTER (WHERE Class = 0) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE Class = 1), 0) AS ratio FROM s)
SELECT synth_id, Class, CASE WHEN w.ratio IS NULL THEN NULL WHEN Class = 1 THEN w.ratio ELSE 1.0 END AS weight
FROM s CROSS JOIN w
