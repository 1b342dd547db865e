-- Priced current sales and requests with a position, and the number of their month.
sold AS (
  SELECT c.row_id, c.latitude AS lat, c.longitude AS lng, c.sale_year * 12 + c.sale_month AS month_no, b.year, b.flat_type,
         b.resale_price, b.price_per_sqm
  FROM current_sales c JOIN base b USING (row_id)
  WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND c.resale_price IS NOT NULL
),
asked AS (
  SELECT row_id, latitude, longitude, regexp_replace(lower(trim(flat_type)), '^([1-5])-room$', '\1 room') AS flat_type,
         CASE WHEN regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
              THEN CAST(left(month, 4) AS INTEGER) * 12 + CAST(right(month, 2) AS INTEGER) END AS month_no
  FROM valuation_requests
)
