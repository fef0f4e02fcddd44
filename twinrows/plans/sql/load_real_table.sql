SELECT 'card_txn' AS table_name, (SELECT count(*) FROM card_txn) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'card_txn') AS INTEGER) AS n_columns
UNION ALL
SELECT 'synth_txn', (SELECT count(*) FROM synth_txn),
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'synth_txn') AS INTEGER)
