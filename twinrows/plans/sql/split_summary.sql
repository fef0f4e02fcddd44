WITH lab AS (SELECT Class FROM card_txn WHERE Class IS NOT NULL),
     n AS (SELECT count(*) AS n, CAST(ceil(0.25 * count(*)) AS BIGINT) AS n_test FROM lab),
     c AS (SELECT Class, count(*) AS nc FROM lab GROUP BY Class),
     q AS (SELECT c.Class, c.nc, CAST(c.nc AS DOUBLE) * n.n_test / n.n AS raw, n.n_test FROM c CROSS JOIN n),
     f AS (SELECT Class, nc, CAST(floor(raw) AS BIGINT) AS base, raw - floor(raw) AS frac, n_test FROM q),
     left_over AS (SELECT max(n_test) - sum(base) AS k FROM f),
     ranked AS (SELECT f.*, row_number() OVER (ORDER BY frac DESC, Class) AS rk FROM f),
     quota AS (SELECT Class, nc, base + CASE WHEN rk <= (SELECT k FROM left_over) THEN 1 ELSE 0 END AS test_n FROM ranked),
     sets AS (
       SELECT 'synthetic' AS set_name, count(*) AS n, count(*) FILTER (WHERE Class = 1) AS f FROM (SELECT * FROM synth_txn WHERE run_id = 7001) WHERE Class IS NOT NULL
       UNION ALL SELECT 'train', sum(nc - test_n), sum(CASE WHEN Class = 1 THEN nc - test_n ELSE 0 END) FROM quota
       UNION ALL SELECT 'test', sum(test_n), sum(CASE WHEN Class = 1 THEN test_n ELSE 0 END) FROM quota)
SELECT set_name, CAST(n AS BIGINT) AS n, CASE WHEN n > 0 THEN 100.0 * f / n END AS fraud_pct FROM sets
