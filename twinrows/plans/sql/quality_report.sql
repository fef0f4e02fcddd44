WITH
  grp(g) AS (SELECT 7001),
  real_rows AS (SELECT 7001 AS g, * FROM card_txn),
  synth_rows AS (SELECT run_id AS g, * FROM synth_txn WHERE run_id = 7001),
  {run_quality}
SELECT n_real, n_synth, shape_score, trend_score, CASE WHEN trend_score IS NULL THEN shape_score ELSE (shape_score + trend_score) / 2 END AS overall_quality FROM report
