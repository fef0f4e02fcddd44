WITH cols(column_name, pos) AS (VALUES ('Amount', 0), ('Time', 1), ('Class', 2)),
     r AS (SELECT column_name, avg(value) AS m, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi FROM (SELECT unnest(['Amount', 'Time', 'Class']) AS column_name, unnest([CASE WHEN isnan(CAST(Amount AS DOUBLE)) THEN NULL ELSE Amount END, CASE WHEN isnan(CAST(Time AS DOUBLE)) THEN NULL ELSE Time END, CAST(Class AS DOUBLE)]) AS value FROM card_txn) GROUP BY column_name),
     s AS (SELECT column_name, avg(value) AS m, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi FROM (SELECT unnest(['Amount', 'Time', 'Class']) AS column_name, unnest([CASE WHEN isnan(CAST(Amount AS DOUBLE)) THEN NULL ELSE Amount END, CASE WHEN isnan(CAST(Time AS DOUBLE)) THEN NULL ELSE Time END, CAST(Class AS DOUBLE)]) AS value FROM (SELECT * FROM synth_txn WHERE run_id = 7001)) GROUP BY column_name)
SELECT c.column_name, r.m AS real_mean, r.sd AS real_std, r.lo AS real_min, r.hi AS real_max,
       s.m AS synth_mean, s.sd AS synth_std, s.lo AS synth_min, s.hi AS synth_max
FROM cols c LEFT JOIN r USING (column_name) LEFT JOIN s USING (column_name) ORDER BY c.pos
