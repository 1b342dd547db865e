WITH {current_sales}, {base}, errors AS ({row_errors}),
levels AS (
  SELECT e.*, unnest(['town', 'flat_type', 'storey_band', 'year']) AS dimension,
         unnest([b.town, b.flat_type, b.storey_band, CAST(b.year AS VARCHAR)]) AS level
  FROM errors e JOIN base b USING (row_id)
),
whole AS (SELECT split, sum(signed_error * signed_error) AS squares FROM errors GROUP BY split)
SELECT split, dimension, level, count(*) AS n, sqrt(avg(signed_error * signed_error)) AS rmse, avg(signed_error) AS bias,
       avg(rel_error) AS mean_rel_error, count(*) FILTER (WHERE gross) AS n_gross,
       sum(signed_error * signed_error) / nullif(any_value(squares), 0) AS error_share
FROM levels JOIN whole USING (split) GROUP BY split, dimension, level
