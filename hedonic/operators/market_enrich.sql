WITH {current_sales}, {base}, supply AS ({supply_pivot}),
records AS (
  SELECT sheet, TRY_CAST(left(max(trim(cell)) FILTER (WHERE col_name IN ('quarter', 'financial_year')), 4) AS INTEGER) AS year,
         TRY_CAST(right(max(trim(cell)) FILTER (WHERE col_name = 'quarter'), 1) AS INTEGER) AS quarter,
         lower(trim(max(cell) FILTER (WHERE col_name = 'town'))) AS town,
         regexp_replace(lower(trim(max(cell) FILTER (WHERE col_name = 'flat_type'))), '^([1-5])-room$', '\1 room') AS flat_type,
         max({number}) FILTER (WHERE col_name IN ('price', 'no_of_resale_applications', 'resale_transactions')) AS value
  FROM workbook_cells WHERE sheet IN ('median-resale-prices', 'resale-applications', 'resale-transactions')
  GROUP BY workbook, sheet, row_no
)
SELECT b.row_id, m.value AS median_resale_price, a.value AS resale_applications, t.value AS resale_transactions,
       s.hdb_completed, s.hdb_under_construction, s.dbss_completed, s.dbss_under_construction
FROM base b
LEFT JOIN records m ON m.sheet = 'median-resale-prices' AND m.year = b.year AND m.quarter = b.quarter AND m.town = b.town
  AND m.flat_type = b.flat_type
LEFT JOIN records a ON a.sheet = 'resale-applications' AND a.year = b.year AND a.quarter = b.quarter AND a.flat_type = b.flat_type
LEFT JOIN records t ON t.sheet = 'resale-transactions' AND t.year = b.year AND t.flat_type = b.flat_type
LEFT JOIN supply s ON s.year = b.year AND s.town = b.town
