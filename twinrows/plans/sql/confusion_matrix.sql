WITH cnt AS (
  SELECT model_name,
         count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn
  FROM (SELECT DISTINCT ON (model_name, txn_id) * FROM txn_predictions WHERE actual IS NOT NULL) GROUP BY model_name)
SELECT model_name, a AS actual, p AS predicted, n FROM (
  SELECT model_name, 0 AS a, 0 AS p, tn AS n FROM cnt UNION ALL
  SELECT model_name, 0, 1, fp FROM cnt UNION ALL
  SELECT model_name, 1, 0, fn FROM cnt UNION ALL
  SELECT model_name, 1, 1, tp FROM cnt)
ORDER BY model_name, actual, predicted
