WITH cells AS (SELECT DISTINCT * FROM workbook_cells WHERE sheet IN ('annual', 'quarterly', 'monthly')),
periods AS (
  SELECT workbook, sheet, row_no, TRY_CAST(left(trim(cell), 4) AS INTEGER) AS year,
         CASE WHEN sheet = 'quarterly' THEN CAST(substr(trim(cell), 6, 1) AS INTEGER) END AS quarter,
         CASE WHEN sheet = 'monthly' THEN month(strptime(trim(cell), '%Y %b'))::INTEGER END AS month
  FROM cells
  WHERE col_name = 'Variables' AND regexp_full_match(trim(cell), CASE sheet
    WHEN 'annual' THEN '[0-9]{4}' WHEN 'quarterly' THEN '[0-9]{4} [1-4]Q'
    ELSE '[0-9]{4} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)' END)
)
SELECT sheet AS grain, year, quarter, month, col_name AS indicator, {number} AS value
FROM cells JOIN periods USING (workbook, sheet, row_no) WHERE col_name <> 'Variables'
