WITH f AS (
  SELECT 'real' AS side, unnest(['Time', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12', 'V13', 'V14', 'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23', 'V24', 'V25', 'V26', 'V27', 'V28', 'Amount', 'entry_mode', 'Class']) AS column_name, unnest([CAST((Time IS NULL OR isnan(CAST(Time AS DOUBLE))) AS INTEGER), CAST((V1 IS NULL OR isnan(CAST(V1 AS DOUBLE))) AS INTEGER), CAST((V2 IS NULL OR isnan(CAST(V2 AS DOUBLE))) AS INTEGER), CAST((V3 IS NULL OR isnan(CAST(V3 AS DOUBLE))) AS INTEGER), CAST((V4 IS NULL OR isnan(CAST(V4 AS DOUBLE))) AS INTEGER), CAST((V5 IS NULL OR isnan(CAST(V5 AS DOUBLE))) AS INTEGER), CAST((V6 IS NULL OR isnan(CAST(V6 AS DOUBLE))) AS INTEGER), CAST((V7 IS NULL OR isnan(CAST(V7 AS DOUBLE))) AS INTEGER), CAST((V8 IS NULL OR isnan(CAST(V8 AS DOUBLE))) AS INTEGER), CAST((V9 IS NULL OR isnan(CAST(V9 AS DOUBLE))) AS INTEGER), CAST((V10 IS NULL OR isnan(CAST(V10 AS DOUBLE))) AS INTEGER), CAST((V11 IS NULL OR isnan(CAST(V11 AS DOUBLE))) AS INTEGER), CAST((V12 IS NULL OR isnan(CAST(V12 AS DOUBLE))) AS INTEGER), CAST((V13 IS NULL OR isnan(CAST(V13 AS DOUBLE))) AS INTEGER), CAST((V14 IS NULL OR isnan(CAST(V14 AS DOUBLE))) AS INTEGER), CAST((V15 IS NULL OR isnan(CAST(V15 AS DOUBLE))) AS INTEGER), CAST((V16 IS NULL OR isnan(CAST(V16 AS DOUBLE))) AS INTEGER), CAST((V17 IS NULL OR isnan(CAST(V17 AS DOUBLE))) AS INTEGER), CAST((V18 IS NULL OR isnan(CAST(V18 AS DOUBLE))) AS INTEGER), CAST((V19 IS NULL OR isnan(CAST(V19 AS DOUBLE))) AS INTEGER), CAST((V20 IS NULL OR isnan(CAST(V20 AS DOUBLE))) AS INTEGER), CAST((V21 IS NULL OR isnan(CAST(V21 AS DOUBLE))) AS INTEGER), CAST((V22 IS NULL OR isnan(CAST(V22 AS DOUBLE))) AS INTEGER), CAST((V23 IS NULL OR isnan(CAST(V23 AS DOUBLE))) AS INTEGER), CAST((V24 IS NULL OR isnan(CAST(V24 AS DOUBLE))) AS INTEGER), CAST((V25 IS NULL OR isnan(CAST(V25 AS DOUBLE))) AS INTEGER), CAST((V26 IS NULL OR isnan(CAST(V26 AS DOUBLE))) AS INTEGER), CAST((V27 IS NULL OR isnan(CAST(V27 AS DOUBLE))) AS INTEGER), CAST((V28 IS NULL OR isnan(CAST(V28 AS DOUBLE))) AS INTEGER), CAST((Amount IS NULL OR isnan(CAST(Amount AS DOUBLE))) AS INTEGER), CAST((entry_mode IS NULL) AS INTEGER), CAST((Class IS NULL) AS INTEGER)]) AS m FROM card_txn
  UNION ALL
  SELECT 'run_' || CAST(run_id AS VARCHAR), unnest(['Time', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12', 'V13', 'V14', 'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23', 'V24', 'V25', 'V26', 'V27', 'V28', 'Amount', 'entry_mode', 'Class']), unnest([CAST((Time IS NULL OR isnan(CAST(Time AS DOUBLE))) AS INTEGER), CAST((V1 IS NULL OR isnan(CAST(V1 AS DOUBLE))) AS INTEGER), CAST((V2 IS NULL OR isnan(CAST(V2 AS DOUBLE))) AS INTEGER), CAST((V3 IS NULL OR isnan(CAST(V3 AS DOUBLE))) AS INTEGER), CAST((V4 IS NULL OR isnan(CAST(V4 AS DOUBLE))) AS INTEGER), CAST((V5 IS NULL OR isnan(CAST(V5 AS DOUBLE))) AS INTEGER), CAST((V6 IS NULL OR isnan(CAST(V6 AS DOUBLE))) AS INTEGER), CAST((V7 IS NULL OR isnan(CAST(V7 AS DOUBLE))) AS INTEGER), CAST((V8 IS NULL OR isnan(CAST(V8 AS DOUBLE))) AS INTEGER), CAST((V9 IS NULL OR isnan(CAST(V9 AS DOUBLE))) AS INTEGER), CAST((V10 IS NULL OR isnan(CAST(V10 AS DOUBLE))) AS INTEGER), CAST((V11 IS NULL OR isnan(CAST(V11 AS DOUBLE))) AS INTEGER), CAST((V12 IS NULL OR isnan(CAST(V12 AS DOUBLE))) AS INTEGER), CAST((V13 IS NULL OR isnan(CAST(V13 AS DOUBLE))) AS INTEGER), CAST((V14 IS NULL OR isnan(CAST(V14 AS DOUBLE))) AS INTEGER), CAST((V15 IS NULL OR isnan(CAST(V15 AS DOUBLE))) AS INTEGER), CAST((V16 IS NULL OR isnan(CAST(V16 AS DOUBLE))) AS INTEGER), CAST((V17 IS NULL OR isnan(CAST(V17 AS DOUBLE))) AS INTEGER), CAST((V18 IS NULL OR isnan(CAST(V18 AS DOUBLE))) AS INTEGER), CAST((V19 IS NULL OR isnan(CAST(V19 AS DOUBLE))) AS INTEGER), CAST((V20 IS NULL OR isnan(CAST(V20 AS DOUBLE))) AS INTEGER), CAST((V21 IS NULL OR isnan(CAST(V21 AS DOUBLE))) AS INTEGER), CAST((V22 IS NULL OR isnan(CAST(V22 AS DOUBLE))) AS INTEGER), CAST((V23 IS NULL OR isnan(CAST(V23 AS DOUBLE))) AS INTEGER), CAST((V24 IS NULL OR isnan(CAST(V24 AS DOUBLE))) AS INTEGER), CAST((V25 IS NULL OR isnan(CAST(V25 AS DOUBLE))) AS INTEGER), CAST((V26 IS NULL OR isnan(CAST(V26 AS DOUBLE))) AS INTEGER), CAST((V27 IS NULL OR isnan(CAST(V27 AS DOUBLE))) AS INTEGER), CAST((V28 IS NULL OR isnan(CAST(V28 AS DOUBLE))) AS INTEGER), CAST((Amount IS NULL OR isnan(CAST(Amount AS DOUBLE))) AS INTEGER), CAST((entry_mode IS NULL) AS INTEGER), CAST((Class IS NULL) AS INTEGER)]) FROM synth_txn)
SELECT side, column_name, count(*) AS n_rows, CAST(sum(m) AS BIGINT) AS n_null, 100.0 * sum(m) / count(*) AS null_pct
FROM f GROUP BY side, column_name ORDER BY side, column_name
