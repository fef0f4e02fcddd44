SELECT * FROM synth_txn WHERE run_id = 7001 ORDER BY synth_id LIMIT 5
