WITH
  real_rows AS (SELECT Class AS g, * FROM card_txn),
  synth_rows AS (SELECT Class AS g, * FROM synth_txn WHERE run_id = 7001),
  grp(g) AS (SELECT g FROM real_rows WHERE g IS NOT NULL INTERSECT SELECT g FROM synth_rows WHERE g IS NOT NULL),
  {run_quality}
SELECT CAST(g AS INTEGER) AS Class, column_name, metric, score FROM shapes WHERE column_name <> 'Class' ORDER BY g, pos
