WITH {current_sales}, {base}
SELECT c.row_id, c.storey_range, b.storey_band FROM current_sales c JOIN base b USING (row_id)
