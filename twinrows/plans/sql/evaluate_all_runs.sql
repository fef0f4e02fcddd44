WITH
  grp(g) AS (SELECT DISTINCT run_id FROM synth_txn),
  real_rows AS (SELECT * FROM grp CROSS JOIN card_txn),
  synth_rows AS (SELECT run_id AS g, * FROM synth_txn),
  {run_quality},
  q AS (SELECT g, n_synth, shape_score, trend_score, CASE WHEN trend_score IS NULL THEN shape_score ELSE (shape_score + trend_score) / 2 END AS overall_quality FROM report)
SELECT g AS run_id, n_synth, shape_score, trend_score, overall_quality, CASE WHEN overall_quality >= 0.9 THEN 'EXCELLENT' WHEN overall_quality >= 0.8 THEN 'GOOD' WHEN overall_quality >= 0.7 THEN 'ACCEPTABLE' ELSE 'NEEDS IMPROVEMENT' END AS grade FROM q ORDER BY run_id
