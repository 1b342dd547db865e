WITH {current_sales}, {base},
priced AS (SELECT * FROM base WHERE resale_price IS NOT NULL),
f AS (SELECT quantile_cont(floor_area_sqm, 0.25) AS q1, quantile_cont(floor_area_sqm, 0.75) AS q3 FROM priced)
SELECT row_id, flat_type, floor_area_sqm FROM priced, f
WHERE NOT coalesce(floor_area_sqm < q1 - 1.5 * (q3 - q1) OR floor_area_sqm > q3 + 1.5 * (q3 - q1), false)
  AND flat_type IN ('2 room', '3 room', '4 room', '5 room', 'executive')
