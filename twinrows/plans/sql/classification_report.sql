WITH cnt AS (
  SELECT model_name,
         count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn
  FROM (SELECT DISTINCT ON (model_name, txn_id) * FROM txn_predictions WHERE actual IS NOT NULL) GROUP BY model_name),
  k AS (SELECT model_name, tp, fp, fn, tn, tp + fp + fn + tn AS total,
               coalesce(CAST(tn AS DOUBLE) / NULLIF(tn + fn, 0), 0.0) AS p0, coalesce(CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0), 0.0) AS r0,
               coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0), 0.0) AS p1, coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0), 0.0) AS r1
        FROM cnt),
  f AS (SELECT *, coalesce(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0.0) AS f0, coalesce(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0.0) AS f1,
               tn + fp AS s0, tp + fn AS s1 FROM k)
SELECT model_name, row_label, precision, recall, f1, support FROM (
  SELECT model_name, 'Legitimate' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support, 0 AS o FROM f UNION ALL
  SELECT model_name, 'Fraud', p1, r1, f1, s1, 1 FROM f UNION ALL
  SELECT model_name, 'accuracy', NULL, NULL, coalesce(CAST(tp + tn AS DOUBLE) / NULLIF(total, 0), 0.0), total, 2 FROM f UNION ALL
  SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total, 3 FROM f UNION ALL
  SELECT model_name, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / NULLIF(total, 0), 0.0), coalesce((r0 * s0 + r1 * s1) / NULLIF(total, 0), 0.0),
         coalesce((f0 * s0 + f1 * s1) / NULLIF(total, 0), 0.0), total, 4 FROM f)
ORDER BY model_name, o
