WITH {current_sales}, {base}, series AS ({ingest_workbook_series})
SELECT b.row_id, k.grain, k.indicator, s.value
FROM base b CROSS JOIN (SELECT DISTINCT grain, indicator FROM series) k
LEFT JOIN series s ON s.grain = k.grain AND s.indicator = k.indicator AND s.year = b.year
  AND (k.grain <> 'quarterly' OR s.quarter = b.quarter) AND (k.grain <> 'monthly' OR s.month = b.month_num)
