WITH
  real_rows AS (SELECT * REPLACE (CAST(Class AS VARCHAR) AS Class) FROM card_txn),
  synth_rows AS (SELECT * REPLACE (CAST(Class AS VARCHAR) AS Class) FROM synth_txn),
  rn AS (SELECT column_name, value FROM (UNPIVOT real_rows ON Time, COLUMNS('^V[0-9]+$'), Amount INTO NAME column_name VALUE value) WHERE NOT isnan(CAST(value AS DOUBLE))),
  sn AS (SELECT run_id, column_name, value FROM (UNPIVOT synth_rows ON Time, COLUMNS('^V[0-9]+$'), Amount INTO NAME column_name VALUE value) WHERE NOT isnan(CAST(value AS DOUBLE))),
  rc AS (SELECT DISTINCT column_name, value FROM (UNPIVOT real_rows ON entry_mode, Class INTO NAME column_name VALUE value)),
  sc AS (SELECT run_id, column_name, value FROM (UNPIVOT synth_rows ON entry_mode, Class INTO NAME column_name VALUE value)),
  ends AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM rn GROUP BY 1),
  known AS (SELECT column_name, count(*) AS n FROM rc GROUP BY 1),
  found AS (
    SELECT run_id, column_name, count(*) AS n_values, count(*) FILTER (WHERE value < lo OR value > hi) AS n_invalid,
           greatest(1 - (greatest(min(value) - any_value(lo), 0) * -1 * -1 + greatest(any_value(hi) - max(value), 0)) / nullif(any_value(hi) - any_value(lo), 0), 0) AS coverage,
           any_value(hi) > any_value(lo) AS spread
    FROM sn JOIN ends USING (column_name) GROUP BY 1, 2
    UNION ALL
    SELECT run_id, sc.column_name, count(*), count(*) FILTER (WHERE rc.value IS NULL), count(DISTINCT rc.value) / any_value(known.n), true
    FROM sc JOIN known USING (column_name) LEFT JOIN rc ON rc.column_name = sc.column_name AND rc.value = sc.value GROUP BY 1, 2)
SELECT r.run_id, c.column_name, coalesce(n_values, 0) AS n_values, n_invalid, 1 - n_invalid / n_values AS validity, CASE WHEN spread THEN coverage END AS coverage
FROM (SELECT DISTINCT run_id FROM synth_txn) r
CROSS JOIN (SELECT unnest(['Time', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12', 'V13', 'V14', 'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23', 'V24', 'V25', 'V26', 'V27', 'V28', 'Amount', 'entry_mode', 'Class']) AS column_name) c
LEFT JOIN found f ON f.run_id = r.run_id AND f.column_name = c.column_name
