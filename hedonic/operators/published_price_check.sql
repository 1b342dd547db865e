WITH {current_sales}, {base},
cells AS (
  SELECT workbook, row_no, max(trim(cell)) FILTER (WHERE col_name = 'quarter') AS period,
         lower(trim(max(cell) FILTER (WHERE col_name = 'town'))) AS town,
         regexp_replace(lower(trim(max(cell) FILTER (WHERE col_name = 'flat_type'))), '^([1-5])-room$', '\1 room') AS flat_type,
         max({number}) FILTER (WHERE col_name = 'price') AS published
  FROM workbook_cells WHERE sheet = 'median-resale-prices' GROUP BY workbook, row_no
),
sheet AS (
  SELECT CAST(left(period, 4) AS INTEGER) AS year, CAST(right(period, 1) AS INTEGER) AS quarter, town, flat_type, published
  FROM cells WHERE regexp_full_match(period, '[0-9]{4}-Q[1-4]')
),
own AS (
  SELECT year, CAST(quarter AS INTEGER) AS quarter, town, flat_type, count(*) AS n_sales, median(resale_price) AS own_median
  FROM base WHERE resale_price IS NOT NULL GROUP BY ALL
)
SELECT year, quarter, town, flat_type, published, coalesce(n_sales, 0) AS n_sales, own_median,
       own_median / nullif(published, 0) AS ratio, coalesce(published, own_median) AS filled
FROM sheet FULL JOIN own USING (year, quarter, town, flat_type)
