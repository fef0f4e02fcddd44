WITH
  grp(g) AS (SELECT 7001),
  real_rows AS (SELECT 7001 AS g, * FROM card_txn),
  synth_rows AS (SELECT run_id AS g, * FROM synth_txn WHERE run_id = 7001),
  {run_quality}
SELECT column_a, column_b, metric, score, avg(score) OVER () AS trend_score FROM trends ORDER BY pa, pb
