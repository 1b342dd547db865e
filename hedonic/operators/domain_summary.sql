WITH {current_sales}, {base},
priced AS (SELECT * FROM base WHERE resale_price IS NOT NULL),
numbers AS (
  SELECT unnest(['floor_area_sqm', 'flat_age', 'year', 'resale_price']) AS column_name,
         unnest([floor_area_sqm, flat_age, year, resale_price]::DOUBLE[]) AS v
  FROM priced
),
texts AS (
  SELECT unnest(['town', 'flat_type', 'storey_band']) AS column_name, unnest([town, flat_type, storey_band]) AS v FROM priced
)
SELECT column_name, min(v) AS min, avg(v) AS mean, max(v) AS max, NULL::VARCHAR[] AS levels FROM numbers GROUP BY column_name
UNION ALL
SELECT column_name, NULL, NULL, NULL, list(DISTINCT v ORDER BY v) FILTER (WHERE v IS NOT NULL) FROM texts GROUP BY column_name
