WITH cnt AS (
  SELECT model_name,
         count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn
  FROM (SELECT DISTINCT ON (model_name, txn_id) * FROM txn_predictions WHERE actual IS NOT NULL) GROUP BY model_name),
  m AS (SELECT model_name, tp, fp, fn, tn,
               coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0), 0.0) AS precision,
               coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0), 0.0) AS recall,
               coalesce(CAST(2 * tp AS DOUBLE) / NULLIF(2 * tp + fp + fn, 0), 0.0) AS f1
        FROM cnt)
SELECT * FROM m ORDER BY model_name
