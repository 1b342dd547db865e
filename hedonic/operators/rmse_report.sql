WITH {current_sales},
paired AS (
  SELECT p.run_name, p.split, p.fold, p.prediction - c.resale_price AS e
  FROM run_predictions p JOIN current_sales c USING (row_id)
  WHERE p.split IN ('validation', 'holdout') AND c.resale_price IS NOT NULL
)
SELECT run_name, split, fold, count(*) AS n, sqrt(avg(e * e)) AS rmse
FROM paired WHERE split = 'validation' AND fold IS NOT NULL GROUP BY run_name, split, fold
UNION ALL
SELECT run_name, split, NULL, count(*), sqrt(avg(e * e)) FROM paired GROUP BY run_name, split
