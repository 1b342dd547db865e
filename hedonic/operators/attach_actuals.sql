WITH {current_sales}
SELECT p.run_name, p.row_id, p.split, p.fold, p.prediction, c.resale_price AS actual
FROM run_predictions p JOIN current_sales c USING (row_id)
WHERE p.split IN ('validation', 'holdout') AND c.resale_price IS NOT NULL
