SELECT txn_id, [CASE WHEN isnan(CAST(Time AS DOUBLE)) THEN NULL ELSE Time END, CASE WHEN isnan(CAST(V1 AS DOUBLE)) THEN NULL ELSE V1 END, CASE WHEN isnan(CAST(V2 AS DOUBLE)) THEN NULL ELSE V2 END, CASE WHEN isnan(CAST(V3 AS DOUBLE)) THEN NULL ELSE V3 END, CASE WHEN isnan(CAST(V4 AS DOUBLE)) THEN NULL ELSE V4 END, CASE WHEN isnan(CAST(V5 AS DOUBLE)) THEN NULL ELSE V5 END, CASE WHEN isnan(CAST(V6 AS DOUBLE)) THEN NULL ELSE V6 END, CASE WHEN isnan(CAST(V7 AS DOUBLE)) THEN NULL ELSE V7 END, CASE WHEN isnan(CAST(V8 AS DOUBLE)) THEN NULL ELSE V8 END, CASE WHEN isnan(CAST(V9 AS DOUBLE)) THEN NULL ELSE V9 END, CASE WHEN isnan(CAST(V10 AS DOUBLE)) THEN NULL ELSE V10 END, CASE WHEN isnan(CAST(V11 AS DOUBLE)) THEN NULL ELSE V11 END, CASE WHEN isnan(CAST(V12 AS DOUBLE)) THEN NULL ELSE V12 END, CASE WHEN isnan(CAST(V13 AS DOUBLE)) THEN NULL ELSE V13 END, CASE WHEN isnan(CAST(V14 AS DOUBLE)) THEN NULL ELSE V14 END, CASE WHEN isnan(CAST(V15 AS DOUBLE)) THEN NULL ELSE V15 END, CASE WHEN isnan(CAST(V16 AS DOUBLE)) THEN NULL ELSE V16 END, CASE WHEN isnan(CAST(V17 AS DOUBLE)) THEN NULL ELSE V17 END, CASE WHEN isnan(CAST(V18 AS DOUBLE)) THEN NULL ELSE V18 END, CASE WHEN isnan(CAST(V19 AS DOUBLE)) THEN NULL ELSE V19 END, CASE WHEN isnan(CAST(V20 AS DOUBLE)) THEN NULL ELSE V20 END, CASE WHEN isnan(CAST(V21 AS DOUBLE)) THEN NULL ELSE V21 END, CASE WHEN isnan(CAST(V22 AS DOUBLE)) THEN NULL ELSE V22 END, CASE WHEN isnan(CAST(V23 AS DOUBLE)) THEN NULL ELSE V23 END, CASE WHEN isnan(CAST(V24 AS DOUBLE)) THEN NULL ELSE V24 END, CASE WHEN isnan(CAST(V25 AS DOUBLE)) THEN NULL ELSE V25 END, CASE WHEN isnan(CAST(V26 AS DOUBLE)) THEN NULL ELSE V26 END, CASE WHEN isnan(CAST(V27 AS DOUBLE)) THEN NULL ELSE V27 END, CASE WHEN isnan(CAST(V28 AS DOUBLE)) THEN NULL ELSE V28 END, CASE WHEN isnan(CAST(Amount AS DOUBLE)) THEN NULL ELSE Amount END] AS features, entry_mode, Class AS label FROM card_txn
