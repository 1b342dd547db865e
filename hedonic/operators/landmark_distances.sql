WITH {current_sales}, landmarks AS ({select_landmarks})
SELECT c.row_id, a.poi_id, l."column", {km} AS km
FROM current_sales c CROSS JOIN landmarks l JOIN amenities a USING (poi_id)
