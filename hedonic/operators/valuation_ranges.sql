WITH {current_sales}, {base}, paired AS ({attach_actuals}),
ratios AS (
  SELECT b.flat_type, actual / prediction AS ratio FROM paired JOIN base b USING (row_id)
  WHERE run_name = 'baseline' AND split = 'holdout' AND prediction > 0
),
own AS (SELECT flat_type, count(*) AS n, quantile_cont(ratio, 0.05) AS low, quantile_cont(ratio, 0.95) AS high FROM ratios GROUP BY flat_type),
every AS (SELECT count(*) AS n, quantile_cont(ratio, 0.05) AS low, quantile_cont(ratio, 0.95) AS high FROM ratios),
predicted AS (SELECT row_id, avg(prediction) AS p FROM run_predictions WHERE run_name = 'baseline' AND split = 'score' GROUP BY row_id)
SELECT r.row_id AS "Id", p AS "Predicted", p * coalesce(own.low, every.low) AS low, p * coalesce(own.high, every.high) AS high,
       coalesce(own.n, every.n) AS n_evidence
FROM valuation_requests r CROSS JOIN every LEFT JOIN predicted USING (row_id)
LEFT JOIN own ON own.flat_type = regexp_replace(lower(trim(r.flat_type)), '^([1-5])-room$', '\1 room')
