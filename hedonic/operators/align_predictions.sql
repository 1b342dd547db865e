WITH p AS (SELECT * FROM run_predictions WHERE split IN ('validation', 'holdout'))
SELECT row_id,
       coalesce(max(split) FILTER (WHERE run_name = 'baseline'), max(split) FILTER (WHERE run_name = 'market'),
                max(split) FILTER (WHERE run_name = 'trimmed'), max(split) FILTER (WHERE run_name = 'market_trimmed')) AS split,
       max(prediction) FILTER (WHERE run_name = 'baseline') AS baseline,
       max(prediction) FILTER (WHERE run_name = 'market') AS market,
       max(prediction) FILTER (WHERE run_name = 'trimmed') AS trimmed,
       max(prediction) FILTER (WHERE run_name = 'market_trimmed') AS market_trimmed
FROM p GROUP BY row_id
