WITH s AS (
  SELECT count(DISTINCT Class) AS n_classes, count(*) FILTER (WHERE Class = 0) AS n_legit,
         count(*) FILTER (WHERE Class = 1) AS n_fraud, count(*) AS n_all
  FROM card_txn)
SELECT n_classes, n_legit, n_fraud,
       CASE WHEN n_classes = 2 AND n_fraud > 0 THEN CAST(n_legit AS DOUBLE) / n_fraud END AS imbalance_ratio,
       CASE WHEN n_classes = 2 THEN 100.0 * n_fraud / n_all END AS fraud_pct
FROM s
