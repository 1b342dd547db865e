WITH {current_sales},
common AS (
  SELECT c.row_id, c.sale_year BETWEEN 2008 AND 2019 AS in_years, b.prediction - c.resale_price AS eb, m.prediction - c.resale_price AS em
  FROM run_predictions b JOIN run_predictions m USING (row_id) JOIN current_sales c USING (row_id)
  WHERE b.run_name = 'baseline' AND m.run_name = 'market' AND b.split = 'holdout' AND m.split = 'holdout'
    AND c.resale_price IS NOT NULL
),
r AS (
  SELECT 'all' AS segment, count(*) AS n, sqrt(avg(eb * eb)) AS rmse_baseline, sqrt(avg(em * em)) AS rmse_market FROM common
  UNION ALL
  SELECT 'market_years', count(*), sqrt(avg(eb * eb)), sqrt(avg(em * em)) FROM common WHERE in_years
)
SELECT *, rmse_baseline - rmse_market AS gain FROM r
