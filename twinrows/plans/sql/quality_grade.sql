WITH
  grp(g) AS (SELECT 7001),
  real_rows AS (SELECT 7001 AS g, * FROM card_txn),
  synth_rows AS (SELECT run_id AS g, * FROM synth_txn WHERE run_id = 7001),
  {run_quality},
  q AS (SELECT CASE WHEN trend_score IS NULL THEN shape_score ELSE (shape_score + trend_score) / 2 END AS overall_quality FROM report)
SELECT overall_quality, CASE WHEN overall_quality >= 0.9 THEN 'EXCELLENT' WHEN overall_quality >= 0.8 THEN 'GOOD' WHEN overall_quality >= 0.7 THEN 'ACCEPTABLE' ELSE 'NEEDS IMPROVEMENT' END AS grade FROM q
