WITH {current_sales},
paired AS (
  SELECT p.row_id, p.split, p.prediction, c.resale_price AS actual
  FROM run_predictions p JOIN current_sales c USING (row_id)
  WHERE p.split IN ('validation', 'holdout') AND c.resale_price IS NOT NULL AND p.run_name = 'baseline'
),
e AS (
  SELECT *, prediction - actual AS signed_error, abs(prediction - actual) AS abs_error,
         CASE WHEN actual <> 0 THEN abs(prediction - actual) / actual END AS rel_error,
         CASE WHEN actual <> 0 THEN prediction / actual - 1 END AS ratio
  FROM paired
)
SELECT *, coalesce(rel_error > 0.5 OR ratio > 1.5 OR ratio < -0.35, false) AS gross FROM e
