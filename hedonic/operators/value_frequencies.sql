WITH {current_sales}, {base},
long AS (
  SELECT unnest(['town', 'flat_type', 'storey_band', 'flat_model']) AS column_name,
         unnest([b.town, b.flat_type, b.storey_band, c.flat_model]) AS value
  FROM base b JOIN current_sales c USING (row_id)
),
counted AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY column_name, value)
SELECT column_name, value, n, 100.0 * n / (SELECT count(*) FROM current_sales) AS pct FROM counted
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) <= 10
