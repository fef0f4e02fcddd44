WITH r AS (SELECT Class, count(*) AS n FROM card_txn WHERE Class IS NOT NULL GROUP BY Class),
     s AS (SELECT Class, count(*) AS n FROM (SELECT * FROM synth_txn WHERE run_id = 7001) WHERE Class IS NOT NULL GROUP BY Class),
     tr AS (SELECT count(*) AS t FROM card_txn),
     ts AS (SELECT count(*) AS t FROM (SELECT * FROM synth_txn WHERE run_id = 7001))
SELECT coalesce(r.Class, s.Class) AS Class,
       CASE WHEN coalesce(r.Class, s.Class) = 1 THEN 'Fraud' ELSE 'Legitimate' END AS class_name,
       coalesce(r.n, 0) AS real_n, coalesce(s.n, 0) AS synth_n,
       CASE WHEN tr.t > 0 THEN 100.0 * coalesce(r.n, 0) / tr.t END AS real_pct,
       CASE WHEN ts.t > 0 THEN 100.0 * coalesce(s.n, 0) / ts.t END AS synth_pct
FROM r FULL OUTER JOIN s ON r.Class = s.Class CROSS JOIN tr CROSS JOIN ts
ORDER BY 1
