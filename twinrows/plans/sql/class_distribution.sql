SELECT Class, CASE WHEN Class = 1 THEN 'Fraud' ELSE 'Legitimate' END AS class_name, count(*) AS n,
       100.0 * count(*) / (SELECT count(*) FROM card_txn) AS pct
FROM card_txn WHERE Class IS NOT NULL GROUP BY Class ORDER BY Class
