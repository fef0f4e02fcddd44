  ncols(column_name, pos) AS (VALUES ('Time', 0), ('V1', 1), ('V2', 2), ('V3', 3), ('V4', 4), ('V5', 5), ('V6', 6), ('V7', 7), ('V8', 8), ('V9', 9), ('V10', 10), ('V11', 11), ('V12', 12), ('V13', 13), ('V14', 14), ('V15', 15), ('V16', 16), ('V17', 17), ('V18', 18), ('V19', 19), ('V20', 20), ('V21', 21), ('V22', 22), ('V23', 23), ('V24', 24), ('V25', 25), ('V26', 26), ('V27', 27), ('V28', 28), ('Amount', 29)),
  ccols(column_name, pos) AS (VALUES ('entry_mode', 0), ('Class', 1)),
  rl AS (SELECT g, rid, column_name, value FROM (SELECT g, rid, unnest(['Time', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12', 'V13', 'V14', 'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23', 'V24', 'V25', 'V26', 'V27', 'V28', 'Amount']) AS column_name, unnest([CASE WHEN isnan(CAST(Time AS DOUBLE)) THEN NULL ELSE Time END, CASE WHEN isnan(CAST(V1 AS DOUBLE)) THEN NULL ELSE V1 END, CASE WHEN isnan(CAST(V2 AS DOUBLE)) THEN NULL ELSE V2 END, CASE WHEN isnan(CAST(V3 AS DOUBLE)) THEN NULL ELSE V3 END, CASE WHEN isnan(CAST(V4 AS DOUBLE)) THEN NULL ELSE V4 END, CASE WHEN isnan(CAST(V5 AS DOUBLE)) THEN NULL ELSE V5 END, CASE WHEN isnan(CAST(V6 AS DOUBLE)) THEN NULL ELSE V6 END, CASE WHEN isnan(CAST(V7 AS DOUBLE)) THEN NULL ELSE V7 END, CASE WHEN isnan(CAST(V8 AS DOUBLE)) THEN NULL ELSE V8 END, CASE WHEN isnan(CAST(V9 AS DOUBLE)) THEN NULL ELSE V9 END, CASE WHEN isnan(CAST(V10 AS DOUBLE)) THEN NULL ELSE V10 END, CASE WHEN isnan(CAST(V11 AS DOUBLE)) THEN NULL ELSE V11 END, CASE WHEN isnan(CAST(V12 AS DOUBLE)) THEN NULL ELSE V12 END, CASE WHEN isnan(CAST(V13 AS DOUBLE)) THEN NULL ELSE V13 END, CASE WHEN isnan(CAST(V14 AS DOUBLE)) THEN NULL ELSE V14 END, CASE WHEN isnan(CAST(V15 AS DOUBLE)) THEN NULL ELSE V15 END, CASE WHEN isnan(CAST(V16 AS DOUBLE)) THEN NULL ELSE V16 END, CASE WHEN isnan(CAST(V17 AS DOUBLE)) THEN NULL ELSE V17 END, CASE WHEN isnan(CAST(V18 AS DOUBLE)) THEN NULL ELSE V18 END, CASE WHEN isnan(CAST(V19 AS DOUBLE)) THEN NULL ELSE V19 END, CASE WHEN isnan(CAST(V20 AS DOUBLE)) THEN NULL ELSE V20 END, CASE WHEN isnan(CAST(V21 AS DOUBLE)) THEN NULL ELSE V21 END, CASE WHEN isnan(CAST(V22 AS DOUBLE)) THEN NULL ELSE V22 END, CASE WHEN isnan(CAST(V23 AS DOUBLE)) THEN NULL ELSE V23 END, CASE WHEN isnan(CAST(V24 AS DOUBLE)) THEN NULL ELSE V24 END, CASE WHEN isnan(CAST(V25 AS DOUBLE)) THEN NULL ELSE V25 END, CASE WHEN isnan(CAST(V26 AS DOUBLE)) THEN NULL ELSE V26 END, CASE WHEN isnan(CAST(V27 AS DOUBLE)) THEN NULL ELSE V27 END, CASE WHEN isnan(CAST(V28 AS DOUBLE)) THEN NULL ELSE V28 END, CASE WHEN isnan(CAST(Amount AS DOUBLE)) THEN NULL ELSE Amount END]) AS value
          FROM (SELECT row_number() OVER () AS rid, * FROM real_rows)) WHERE g IN (SELECT g FROM grp)),
  sl AS (SELECT g, rid, column_name, value FROM (SELECT g, rid, unnest(['Time', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12', 'V13', 'V14', 'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23', 'V24', 'V25', 'V26', 'V27', 'V28', 'Amount']) AS column_name, unnest([CASE WHEN isnan(CAST(Time AS DOUBLE)) THEN NULL ELSE Time END, CASE WHEN isnan(CAST(V1 AS DOUBLE)) THEN NULL ELSE V1 END, CASE WHEN isnan(CAST(V2 AS DOUBLE)) THEN NULL ELSE V2 END, CASE WHEN isnan(CAST(V3 AS DOUBLE)) THEN NULL ELSE V3 END, CASE WHEN isnan(CAST(V4 AS DOUBLE)) THEN NULL ELSE V4 END, CASE WHEN isnan(CAST(V5 AS DOUBLE)) THEN NULL ELSE V5 END, CASE WHEN isnan(CAST(V6 AS DOUBLE)) THEN NULL ELSE V6 END, CASE WHEN isnan(CAST(V7 AS DOUBLE)) THEN NULL ELSE V7 END, CASE WHEN isnan(CAST(V8 AS DOUBLE)) THEN NULL ELSE V8 END, CASE WHEN isnan(CAST(V9 AS DOUBLE)) THEN NULL ELSE V9 END, CASE WHEN isnan(CAST(V10 AS DOUBLE)) THEN NULL ELSE V10 END, CASE WHEN isnan(CAST(V11 AS DOUBLE)) THEN NULL ELSE V11 END, CASE WHEN isnan(CAST(V12 AS DOUBLE)) THEN NULL ELSE V12 END, CASE WHEN isnan(CAST(V13 AS DOUBLE)) THEN NULL ELSE V13 END, CASE WHEN isnan(CAST(V14 AS DOUBLE)) THEN NULL ELSE V14 END, CASE WHEN isnan(CAST(V15 AS DOUBLE)) THEN NULL ELSE V15 END, CASE WHEN isnan(CAST(V16 AS DOUBLE)) THEN NULL ELSE V16 END, CASE WHEN isnan(CAST(V17 AS DOUBLE)) THEN NULL ELSE V17 END, CASE WHEN isnan(CAST(V18 AS DOUBLE)) THEN NULL ELSE V18 END, CASE WHEN isnan(CAST(V19 AS DOUBLE)) THEN NULL ELSE V19 END, CASE WHEN isnan(CAST(V20 AS DOUBLE)) THEN NULL ELSE V20 END, CASE WHEN isnan(CAST(V21 AS DOUBLE)) THEN NULL ELSE V21 END, CASE WHEN isnan(CAST(V22 AS DOUBLE)) THEN NULL ELSE V22 END, CASE WHEN isnan(CAST(V23 AS DOUBLE)) THEN NULL ELSE V23 END, CASE WHEN isnan(CAST(V24 AS DOUBLE)) THEN NULL ELSE V24 END, CASE WHEN isnan(CAST(V25 AS DOUBLE)) THEN NULL ELSE V25 END, CASE WHEN isnan(CAST(V26 AS DOUBLE)) THEN NULL ELSE V26 END, CASE WHEN isnan(CAST(V27 AS DOUBLE)) THEN NULL ELSE V27 END, CASE WHEN isnan(CAST(V28 AS DOUBLE)) THEN NULL ELSE V28 END, CASE WHEN isnan(CAST(Amount AS DOUBLE)) THEN NULL ELSE Amount END]) AS value
          FROM (SELECT row_number() OVER () AS rid, * FROM synth_rows)) WHERE g IN (SELECT g FROM grp)),
  pts AS (SELECT g, column_name, value, sum(nr) AS nr, sum(ns) AS ns FROM (
            SELECT g, column_name, value, 1 AS nr, 0 AS ns FROM rl WHERE value IS NOT NULL
            UNION ALL SELECT g, column_name, value, 0, 1 FROM sl WHERE value IS NOT NULL) GROUP BY g, column_name, value),
  cum AS (SELECT g, column_name,
                 sum(nr) OVER (PARTITION BY g, column_name ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cr,
                 sum(ns) OVER (PARTITION BY g, column_name ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cs,
                 sum(nr) OVER (PARTITION BY g, column_name) AS tr, sum(ns) OVER (PARTITION BY g, column_name) AS ts
          FROM pts),
  ks0 AS (SELECT g, column_name, CASE WHEN max(tr) > 0 AND max(ts) > 0 THEN 1 - max(abs(cr / NULLIF(tr, 0) - cs / NULLIF(ts, 0))) END AS score
          FROM cum GROUP BY g, column_name),
  ks AS (SELECT grp.g, ncols.column_name, 'ks_complement' AS metric, ks0.score, ncols.pos
         FROM grp CROSS JOIN ncols LEFT JOIN ks0 ON ks0.g = grp.g AND ks0.column_name = ncols.column_name),
  rc AS (SELECT g, unnest(['entry_mode', 'Class']) AS column_name, unnest([entry_mode, CAST(Class AS VARCHAR)]) AS value FROM real_rows),
  sc AS (SELECT g, unnest(['entry_mode', 'Class']) AS column_name, unnest([entry_mode, CAST(Class AS VARCHAR)]) AS value FROM synth_rows),
  rsh AS (SELECT g, column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY g, column_name) AS p FROM rc WHERE value IS NOT NULL AND g IN (SELECT g FROM grp) GROUP BY g, column_name, value),
  ssh AS (SELECT g, column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY g, column_name) AS p FROM sc WHERE value IS NOT NULL AND g IN (SELECT g FROM grp) GROUP BY g, column_name, value),
  tvd AS (SELECT coalesce(r.g, s.g) AS g, coalesce(r.column_name, s.column_name) AS column_name,
                 sum(abs(coalesce(r.p, 0) - coalesce(s.p, 0))) AS d, count(r.p) AS hr, count(s.p) AS hs
          FROM rsh r FULL OUTER JOIN ssh s ON r.g = s.g AND r.column_name = s.column_name AND r.value = s.value
          GROUP BY 1, 2),
  tv AS (SELECT grp.g, ccols.column_name, 'tv_complement' AS metric,
                CASE WHEN tvd.hr > 0 AND tvd.hs > 0 THEN 1 - 0.5 * tvd.d END AS score, 100 + ccols.pos AS pos
         FROM grp CROSS JOIN ccols LEFT JOIN tvd ON tvd.g = grp.g AND tvd.column_name = ccols.column_name),
  shapes AS (SELECT * FROM ks UNION ALL SELECT * FROM tv),
  lr AS (SELECT 'r' AS side, rl.* FROM rl UNION ALL SELECT 's', sl.* FROM sl),
  lrp AS (SELECT lr.*, ncols.pos FROM lr JOIN ncols USING (column_name) WHERE value IS NOT NULL),
  pr AS (SELECT a.g, a.side, a.pos AS pa, b.pos AS pb, count(*) AS n, corr(a.value, b.value) AS r,
                var_samp(a.value) AS va, var_samp(b.value) AS vb
         FROM lrp a JOIN lrp b ON a.g = b.g AND a.side = b.side AND a.rid = b.rid AND a.pos < b.pos
         GROUP BY a.g, a.side, a.pos, b.pos),
  prr AS (SELECT g, side, pa, pb, CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN greatest(-1.0, least(1.0, r)) END AS r FROM pr),
  cpairs AS (SELECT a.column_name AS column_a, b.column_name AS column_b, a.pos AS pa, b.pos AS pb FROM ncols a JOIN ncols b ON a.pos < b.pos),
  corr AS (SELECT grp.g, cp.column_a, cp.column_b, 'correlation_similarity' AS metric,
                  1 - abs(r.r - s.r) / 2 AS score, r.r AS real_corr, s.r AS synth_corr, cp.pa, cp.pb
           FROM grp CROSS JOIN cpairs cp
           LEFT JOIN prr r ON r.g = grp.g AND r.side = 'r' AND r.pa = cp.pa AND r.pb = cp.pb
           LEFT JOIN prr s ON s.g = grp.g AND s.side = 's' AND s.pa = cp.pa AND s.pb = cp.pb),
  rng AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM
          (SELECT unnest(['Time', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12', 'V13', 'V14', 'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23', 'V24', 'V25', 'V26', 'V27', 'V28', 'Amount']) AS column_name, unnest([CASE WHEN isnan(CAST(Time AS DOUBLE)) THEN NULL ELSE Time END, CASE WHEN isnan(CAST(V1 AS DOUBLE)) THEN NULL ELSE V1 END, CASE WHEN isnan(CAST(V2 AS DOUBLE)) THEN NULL ELSE V2 END, CASE WHEN isnan(CAST(V3 AS DOUBLE)) THEN NULL ELSE V3 END, CASE WHEN isnan(CAST(V4 AS DOUBLE)) THEN NULL ELSE V4 END, CASE WHEN isnan(CAST(V5 AS DOUBLE)) THEN NULL ELSE V5 END, CASE WHEN isnan(CAST(V6 AS DOUBLE)) THEN NULL ELSE V6 END, CASE WHEN isnan(CAST(V7 AS DOUBLE)) THEN NULL ELSE V7 END, CASE WHEN isnan(CAST(V8 AS DOUBLE)) THEN NULL ELSE V8 END, CASE WHEN isnan(CAST(V9 AS DOUBLE)) THEN NULL ELSE V9 END, CASE WHEN isnan(CAST(V10 AS DOUBLE)) THEN NULL ELSE V10 END, CASE WHEN isnan(CAST(V11 AS DOUBLE)) THEN NULL ELSE V11 END, CASE WHEN isnan(CAST(V12 AS DOUBLE)) THEN NULL ELSE V12 END, CASE WHEN isnan(CAST(V13 AS DOUBLE)) THEN NULL ELSE V13 END, CASE WHEN isnan(CAST(V14 AS DOUBLE)) THEN NULL ELSE V14 END, CASE WHEN isnan(CAST(V15 AS DOUBLE)) THEN NULL ELSE V15 END, CASE WHEN isnan(CAST(V16 AS DOUBLE)) THEN NULL ELSE V16 END, CASE WHEN isnan(CAST(V17 AS DOUBLE)) THEN NULL ELSE V17 END, CASE WHEN isnan(CAST(V18 AS DOUBLE)) THEN NULL ELSE V18 END, CASE WHEN isnan(CAST(V19 AS DOUBLE)) THEN NULL ELSE V19 END, CASE WHEN isnan(CAST(V20 AS DOUBLE)) THEN NULL ELSE V20 END, CASE WHEN isnan(CAST(V21 AS DOUBLE)) THEN NULL ELSE V21 END, CASE WHEN isnan(CAST(V22 AS DOUBLE)) THEN NULL ELSE V22 END, CASE WHEN isnan(CAST(V23 AS DOUBLE)) THEN NULL ELSE V23 END, CASE WHEN isnan(CAST(V24 AS DOUBLE)) THEN NULL ELSE V24 END, CASE WHEN isnan(CAST(V25 AS DOUBLE)) THEN NULL ELSE V25 END, CASE WHEN isnan(CAST(V26 AS DOUBLE)) THEN NULL ELSE V26 END, CASE WHEN isnan(CAST(V27 AS DOUBLE)) THEN NULL ELSE V27 END, CASE WHEN isnan(CAST(V28 AS DOUBLE)) THEN NULL ELSE V28 END, CASE WHEN isnan(CAST(Amount AS DOUBLE)) THEN NULL ELSE Amount END]) AS value FROM real_rows) GROUP BY column_name),
  rowsw AS (SELECT 'r' AS side, * FROM (SELECT row_number() OVER () AS rid, * FROM real_rows)
            UNION ALL BY NAME SELECT 's' AS side, * FROM (SELECT row_number() OVER () AS rid, * FROM synth_rows)),
  lb AS (SELECT side, g, rid, entry_mode, CAST(Class AS VARCHAR) AS cls, unnest(['Time', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12', 'V13', 'V14', 'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23', 'V24', 'V25', 'V26', 'V27', 'V28', 'Amount']) AS column_name, unnest([CASE WHEN isnan(CAST(Time AS DOUBLE)) THEN NULL ELSE Time END, CASE WHEN isnan(CAST(V1 AS DOUBLE)) THEN NULL ELSE V1 END, CASE WHEN isnan(CAST(V2 AS DOUBLE)) THEN NULL ELSE V2 END, CASE WHEN isnan(CAST(V3 AS DOUBLE)) THEN NULL ELSE V3 END, CASE WHEN isnan(CAST(V4 AS DOUBLE)) THEN NULL ELSE V4 END, CASE WHEN isnan(CAST(V5 AS DOUBLE)) THEN NULL ELSE V5 END, CASE WHEN isnan(CAST(V6 AS DOUBLE)) THEN NULL ELSE V6 END, CASE WHEN isnan(CAST(V7 AS DOUBLE)) THEN NULL ELSE V7 END, CASE WHEN isnan(CAST(V8 AS DOUBLE)) THEN NULL ELSE V8 END, CASE WHEN isnan(CAST(V9 AS DOUBLE)) THEN NULL ELSE V9 END, CASE WHEN isnan(CAST(V10 AS DOUBLE)) THEN NULL ELSE V10 END, CASE WHEN isnan(CAST(V11 AS DOUBLE)) THEN NULL ELSE V11 END, CASE WHEN isnan(CAST(V12 AS DOUBLE)) THEN NULL ELSE V12 END, CASE WHEN isnan(CAST(V13 AS DOUBLE)) THEN NULL ELSE V13 END, CASE WHEN isnan(CAST(V14 AS DOUBLE)) THEN NULL ELSE V14 END, CASE WHEN isnan(CAST(V15 AS DOUBLE)) THEN NULL ELSE V15 END, CASE WHEN isnan(CAST(V16 AS DOUBLE)) THEN NULL ELSE V16 END, CASE WHEN isnan(CAST(V17 AS DOUBLE)) THEN NULL ELSE V17 END, CASE WHEN isnan(CAST(V18 AS DOUBLE)) THEN NULL ELSE V18 END, CASE WHEN isnan(CAST(V19 AS DOUBLE)) THEN NULL ELSE V19 END, CASE WHEN isnan(CAST(V20 AS DOUBLE)) THEN NULL ELSE V20 END, CASE WHEN isnan(CAST(V21 AS DOUBLE)) THEN NULL ELSE V21 END, CASE WHEN isnan(CAST(V22 AS DOUBLE)) THEN NULL ELSE V22 END, CASE WHEN isnan(CAST(V23 AS DOUBLE)) THEN NULL ELSE V23 END, CASE WHEN isnan(CAST(V24 AS DOUBLE)) THEN NULL ELSE V24 END, CASE WHEN isnan(CAST(V25 AS DOUBLE)) THEN NULL ELSE V25 END, CASE WHEN isnan(CAST(V26 AS DOUBLE)) THEN NULL ELSE V26 END, CASE WHEN isnan(CAST(V27 AS DOUBLE)) THEN NULL ELSE V27 END, CASE WHEN isnan(CAST(V28 AS DOUBLE)) THEN NULL ELSE V28 END, CASE WHEN isnan(CAST(Amount AS DOUBLE)) THEN NULL ELSE Amount END]) AS value
         FROM rowsw WHERE g IN (SELECT g FROM grp)),
  bins AS (SELECT lb.side, lb.g, lb.entry_mode, lb.cls, lb.column_name,
                  CAST(CASE WHEN lb.value IS NULL THEN NULL WHEN rng.hi = rng.lo THEN 0
                       ELSE least(greatest(floor((lb.value - rng.lo) / ((rng.hi - rng.lo) / 10)), 0), 9) END AS BIGINT) AS bin
           FROM lb JOIN rng USING (column_name)),
  cells AS (SELECT side, g, column_name AS column_a, 'entry_mode' AS column_b, CAST(bin AS VARCHAR) AS a, entry_mode AS b, count(*) AS n FROM bins GROUP BY ALL
            UNION ALL SELECT side, g, column_name, 'Class', CAST(bin AS VARCHAR), cls, count(*) FROM bins GROUP BY ALL
            UNION ALL SELECT side, g, 'entry_mode', 'Class', entry_mode, CAST(Class AS VARCHAR), count(*) FROM rowsw WHERE g IN (SELECT g FROM grp) GROUP BY ALL),
  csh AS (SELECT side, g, column_a, column_b, a, b, n / sum(n) OVER (PARTITION BY side, g, column_a, column_b) AS p FROM cells),
  cd AS (SELECT coalesce(r.g, s.g) AS g, coalesce(r.column_a, s.column_a) AS column_a, coalesce(r.column_b, s.column_b) AS column_b,
                sum(abs(coalesce(r.p, 0) - coalesce(s.p, 0))) AS d, count(r.p) AS hr, count(s.p) AS hs
         FROM (SELECT * FROM csh WHERE side = 'r') r FULL OUTER JOIN (SELECT * FROM csh WHERE side = 's') s
           ON r.g = s.g AND r.column_a = s.column_a AND r.column_b = s.column_b AND r.a IS NOT DISTINCT FROM s.a AND r.b IS NOT DISTINCT FROM s.b
         GROUP BY 1, 2, 3),
  allcols AS (SELECT column_name, pos FROM ncols UNION ALL SELECT column_name, 100 + pos FROM ccols),
  tpairs AS (SELECT a.column_name AS column_a, b.column_name AS column_b, a.pos AS pa, b.pos AS pb
             FROM allcols a JOIN allcols b ON a.pos < b.pos WHERE a.pos >= 100 OR b.pos >= 100),
  cont AS (SELECT grp.g, tp.column_a, tp.column_b, 'contingency_similarity' AS metric,
                  CASE WHEN cd.hr > 0 AND cd.hs > 0 THEN 1 - 0.5 * cd.d END AS score, tp.pa, tp.pb
           FROM grp CROSS JOIN tpairs tp LEFT JOIN cd ON cd.g = grp.g AND cd.column_a = tp.column_a AND cd.column_b = tp.column_b),
  trends AS (SELECT g, column_a, column_b, metric, score, pa, pb FROM corr UNION ALL SELECT g, column_a, column_b, metric, score, pa, pb FROM cont),
  sizes AS (SELECT grp.g, coalesce(r.n, 0) AS n_real, coalesce(s.n, 0) AS n_synth FROM grp
             LEFT JOIN (SELECT g, count(*) AS n FROM real_rows GROUP BY 1) r ON r.g = grp.g
             LEFT JOIN (SELECT g, count(*) AS n FROM synth_rows GROUP BY 1) s ON s.g = grp.g),
  report AS (SELECT grp.g, sizes.n_real, sizes.n_synth,
                    (SELECT avg(score) FROM shapes WHERE shapes.g = grp.g) AS shape_score,
                    (SELECT avg(score) FROM trends WHERE trends.g = grp.g) AS trend_score
             FROM grp JOIN sizes USING (g))
