SELECT row_id, split, fold, prediction FROM run_predictions
WHERE run_name = 'baseline' AND split IN ('validation', 'holdout')
ORDER BY row_id
