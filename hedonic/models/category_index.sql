WITH {current_sales}, {base},
long AS (
  SELECT unnest(['flat_type', 'storey_band', 'town', 'street_name', 'flat_model', 'subzone', 'planning_area', 'region']) AS column_name,
         unnest([b.flat_type, b.storey_band, b.town, c.street_name, c.flat_model, c.subzone, c.planning_area, c.region]) AS level
  FROM base b JOIN current_sales c USING (row_id) WHERE b.resale_price IS NOT NULL
),
levels AS (SELECT DISTINCT column_name, level FROM long WHERE level IS NOT NULL)
SELECT column_name, level, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INTEGER AS code FROM levels
UNION ALL
SELECT column_name, NULL, count(level)::INTEGER FROM (SELECT DISTINCT column_name, level FROM long) GROUP BY column_name
