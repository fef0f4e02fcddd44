WITH
  grp(g) AS (SELECT 7001),
  real_rows AS (SELECT 7001 AS g, * FROM card_txn),
  synth_rows AS (SELECT run_id AS g, * FROM synth_txn WHERE run_id = 7001),
  {run_quality},
  q AS (SELECT CASE WHEN trend_score IS NULL THEN shape_score ELSE (shape_score + trend_score) / 2 END AS overall_quality FROM report),
  cnt AS (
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
        FROM cnt),
  w AS (SELECT max(f1) FILTER (WHERE model_name = 'trained_on_real') AS real_f1,
               max(f1) FILTER (WHERE model_name = 'trained_on_synthetic') AS synthetic_f1,
               max(precision) FILTER (WHERE model_name = 'trained_on_real') AS real_p,
               max(precision) FILTER (WHERE model_name = 'trained_on_synthetic') AS synthetic_p,
               max(recall) FILTER (WHERE model_name = 'trained_on_real') AS real_r,
               max(recall) FILTER (WHERE model_name = 'trained_on_synthetic') AS synthetic_r
        FROM m),
  ret AS (SELECT real_f1, synthetic_f1,
                 synthetic_f1 / NULLIF(real_f1, 0) * 100 AS f1_retention,
                 synthetic_p / NULLIF(real_p, 0) * 100 AS precision_retention,
                 synthetic_r / NULLIF(real_r, 0) * 100 AS recall_retention,
                 real_f1 - synthetic_f1 AS f1_gap,
                 (real_f1 - synthetic_f1) / NULLIF(real_f1, 0) * 100 AS f1_gap_pct
          FROM w)
SELECT q.overall_quality, ret.f1_retention,
       CASE WHEN q.overall_quality >= 0.85 AND ret.f1_retention >= 85 THEN 'EXCELLENT'
            WHEN q.overall_quality >= 0.75 AND ret.f1_retention >= 75 THEN 'GOOD'
            WHEN q.overall_quality >= 0.65 AND ret.f1_retention >= 65 THEN 'ACCEPTABLE'
            ELSE 'NEEDS IMPROVEMENT' END AS verdict
FROM q CROSS JOIN ret
