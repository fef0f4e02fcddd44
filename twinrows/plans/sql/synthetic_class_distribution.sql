WITH c AS (SELECT run_id, Class, count(*) AS n FROM synth_txn GROUP BY run_id, Class),
     t AS (SELECT run_id, sum(n) AS total FROM c GROUP BY run_id)
SELECT c.run_id, c.Class, CASE WHEN c.Class = 1 THEN 'Fraud' ELSE 'Legitimate' END AS class_name, c.n,
       100.0 * c.n / t.total AS pct
FROM c JOIN t USING (run_id) WHERE c.Class IS NOT NULL ORDER BY c.run_id, c.Class
