WITH {current_sales},
zones AS (SELECT subzone, count(*) AS n_sales FROM current_sales WHERE subzone IS NOT NULL GROUP BY subzone),
groups AS (SELECT subzone, count(DISTINCT age_group) AS g FROM population GROUP BY subzone)
SELECT z.subzone, z.n_sales, coalesce(g.g, 0)::INTEGER AS present_groups
FROM zones z LEFT JOIN groups g ON z.subzone = g.subzone
WHERE coalesce(g.g, 0) < 18
