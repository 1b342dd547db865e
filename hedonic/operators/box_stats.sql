WITH {current_sales}, {base},
priced AS (SELECT flat_type, resale_price AS v FROM base WHERE resale_price IS NOT NULL),
q AS (
  SELECT flat_type, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM priced GROUP BY flat_type
)
SELECT q.flat_type, q.n, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN priced p USING (flat_type)
GROUP BY q.flat_type, q.n, q.q1, q.median, q.q3
