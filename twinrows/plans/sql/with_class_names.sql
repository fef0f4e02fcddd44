SELECT txn_id, Class, CASE WHEN Class IS NULL THEN NULL WHEN Class = 1 THEN 'Fraud' ELSE 'Legitimate' END AS class_name
FROM card_txn
