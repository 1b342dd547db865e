WITH {current_sales}, aligned AS ({align_predictions}),
area AS (
  SELECT min(floor_area_sqm) AS lo, max(floor_area_sqm) AS hi FROM current_sales
  WHERE row_id IN (SELECT row_id FROM aligned WHERE trimmed IS NOT NULL)
),
placed AS (
  SELECT a.*, coalesce(c.sale_year BETWEEN 2008 AND 2019, false) AS in_years,
         coalesce(c.floor_area_sqm BETWEEN area.lo AND area.hi, false) AS in_area
  FROM aligned a CROSS JOIN area LEFT JOIN current_sales c USING (row_id) WHERE a.baseline IS NOT NULL
)
SELECT row_id, baseline, CASE WHEN in_years AND market IS NOT NULL THEN market ELSE baseline END AS market_routed,
       CASE WHEN in_area AND trimmed IS NOT NULL THEN trimmed ELSE baseline END AS trimmed_routed,
       CASE WHEN in_years AND in_area AND market_trimmed IS NOT NULL THEN market_trimmed ELSE baseline END AS both_routed
FROM placed
