WITH
  s AS (SELECT model_name, score AS threshold, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual <> 1) AS neg
        FROM txn_predictions WHERE actual IS NOT NULL AND score IS NOT NULL AND NOT isnan(CAST(score AS DOUBLE)) GROUP BY 1, 2),
  c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model_name) AS all_pos
        FROM s WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC)),
  m AS (SELECT *, tp / (tp + fp) AS precision, coalesce(tp / nullif(all_pos, 0), 0.0) AS recall FROM c)
SELECT model_name, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(all_pos - tp AS BIGINT) AS fn, precision, recall,
       coalesce(2 * tp / nullif(tp + fp + all_pos, 0), 0.0) AS f1,
       sum(precision * coalesce(pos / nullif(all_pos, 0), 0.0)) OVER (PARTITION BY model_name) AS average_precision
FROM m
