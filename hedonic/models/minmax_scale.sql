WITH {current_sales},
t AS (
  SELECT min(floor_area_sqm) AS lo_a, max(floor_area_sqm) AS hi_a, min(lease_commence_date) AS lo_b, max(lease_commence_date) AS hi_b,
         min(latitude) AS lo_c, max(latitude) AS hi_c, min(longitude) AS lo_d, max(longitude) AS hi_d
  FROM current_sales WHERE resale_price IS NOT NULL
)
SELECT row_id,
       CASE WHEN hi_a = lo_a THEN floor_area_sqm * 0 ELSE (floor_area_sqm - lo_a) / (hi_a - lo_a) END AS floor_area_sqm,
       CASE WHEN hi_b = lo_b THEN lease_commence_date * 0 ELSE (lease_commence_date - lo_b) / (hi_b - lo_b) END AS lease_commence_date,
       CASE WHEN hi_c = lo_c THEN latitude * 0 ELSE (latitude - lo_c) / (hi_c - lo_c) END AS latitude,
       CASE WHEN hi_d = lo_d THEN longitude * 0 ELSE (longitude - lo_d) / (hi_d - lo_d) END AS longitude
FROM valuation_requests CROSS JOIN t
