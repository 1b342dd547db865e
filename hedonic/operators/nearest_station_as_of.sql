WITH {current_sales},
p AS (
  SELECT c.row_id, a.kind, a.poi_id, {km} AS km
  FROM current_sales c JOIN amenities a ON a.family = 'station'
   AND (a.opening_year IS NULL OR a.opening_year < 2004 OR c.sale_year > a.opening_year - 5)
),
n AS (SELECT row_id, kind, arg_min(poi_id, (km, poi_id)) AS poi_id, min(km) AS km FROM p WHERE km IS NOT NULL GROUP BY row_id, kind)
SELECT c.row_id, k.kind, n.poi_id, n.km
FROM current_sales c CROSS JOIN (SELECT unnest(['mrt', 'other']) AS kind) k
LEFT JOIN n ON n.row_id = c.row_id AND n.kind = k.kind
