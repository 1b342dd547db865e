WITH {current_sales}
SELECT * FROM current_sales ORDER BY row_id LIMIT 50
