WITH {current_sales},
pairs AS (
  SELECT c.row_id, a.family, a.lat + a.lng IS NOT NULL AS located, {km} AS km
  FROM current_sales c CROSS JOIN amenities a WHERE a.family IS NOT NULL
)
SELECT row_id, family, count_if(located)::BIGINT AS n, min(km) AS km_min, avg(km) AS km_mean, max(km) AS km_max
FROM pairs GROUP BY row_id, family
