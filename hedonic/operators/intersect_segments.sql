SELECT row_id FROM run_predictions WHERE split IN ('validation', 'holdout') AND run_name = 'market'
INTERSECT
SELECT row_id FROM run_predictions WHERE split IN ('validation', 'holdout') AND run_name = 'trimmed'
