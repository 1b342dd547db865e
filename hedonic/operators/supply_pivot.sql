WITH cells AS (SELECT DISTINCT workbook, row_no, col_name, cell FROM workbook_cells WHERE sheet = 'completion-status'),
rec AS (
  SELECT workbook, row_no,
         max(cell) FILTER (WHERE col_name = 'financial_year') AS financial_year,
         max(cell) FILTER (WHERE col_name = 'town_or_estate') AS town_or_estate,
         max(cell) FILTER (WHERE col_name = 'hdb_or_dbss') AS hdb_or_dbss,
         max(cell) FILTER (WHERE col_name = 'status') AS status,
         max(cell) FILTER (WHERE col_name = 'no_of_units') AS units_text
  FROM cells GROUP BY workbook, row_no
),
typed AS (
  SELECT TRY_CAST(trim(financial_year) AS INTEGER) AS year,
         lower(trim(CASE WHEN trim(town_or_estate) NOT IN ('-', '', 'na', 'none', 'n.a.') THEN town_or_estate END)) AS town,
         hdb_or_dbss, status,
         CASE WHEN length(regexp_replace(trim(units_text), '[^0-9.]', '', 'g')) > 0 THEN
           TRY_CAST(CASE WHEN starts_with(trim(units_text), '-') THEN '-' ELSE '' END
                    || regexp_replace(trim(units_text), '[^0-9.]', '', 'g') AS DOUBLE) END AS units
  FROM rec
)
SELECT year, town,
       sum(units) FILTER (WHERE hdb_or_dbss = 'HDB' AND status = 'Completed') AS hdb_completed,
       sum(units) FILTER (WHERE hdb_or_dbss = 'HDB' AND status = 'Under Construction') AS hdb_under_construction,
       sum(units) FILTER (WHERE hdb_or_dbss = 'DBSS' AND status = 'Completed') AS dbss_completed,
       sum(units) FILTER (WHERE hdb_or_dbss = 'DBSS' AND status = 'Under Construction') AS dbss_under_construction
FROM typed GROUP BY year, town
