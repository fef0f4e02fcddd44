WITH
  grp(g) AS (SELECT DISTINCT run_id FROM synth_txn),
  real_rows AS (SELECT * FROM grp CROSS JOIN card_txn),
  synth_rows AS (SELECT run_id AS g, * FROM synth_txn),
  {run_quality}
SELECT g AS run_id, column_a, column_b, metric, score FROM trends ORDER BY g, pa, pb
