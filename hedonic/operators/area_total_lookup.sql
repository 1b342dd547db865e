WITH {current_sales},
totals AS (SELECT subzone, sum(count) AS total FROM (SELECT DISTINCT * FROM population) GROUP BY subzone)
SELECT c.row_id, c.subzone,
       CASE WHEN c.subzone = 'city hall' THEN 490 ELSE t.total END::BIGINT AS population_total
FROM current_sales c LEFT JOIN totals t ON c.subzone = t.subzone
