WITH v AS (
  SELECT unnest(['entry_mode', 'Class']) AS column_name, unnest([entry_mode, CAST(Class AS VARCHAR)]) AS value FROM card_txn),
  c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY column_name, value),
  w AS (SELECT column_name, value, n, sum(n) OVER (PARTITION BY column_name) AS total,
               sum(n) OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
        FROM c)
SELECT column_name, value, n, n / total AS freq, (upto - n) / total AS cum_lo, upto / total AS cum_hi
FROM w ORDER BY CASE column_name WHEN 'entry_mode' THEN 0 ELSE 1 END, cum_lo
