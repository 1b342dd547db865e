WITH {current_sales}, stations AS ({consolidate_stations}),
p AS (
  SELECT c.row_id, {km} AS km, a.*
  FROM current_sales c JOIN stations a
    ON a.opening_year IS NULL OR a.opening_year < 2004 OR c.sale_year > a.opening_year - 5
),
n AS (
  SELECT row_id, min(km) FILTER (WHERE kind = 'mrt') AS km_mrt, min(km) FILTER (WHERE kind = 'other') AS km_other,
         min(km) FILTER (WHERE interchange) AS km_interchange,
         min(km) FILTER (WHERE on_ew) AS km_ew, min(km) FILTER (WHERE on_ns) AS km_ns, min(km) FILTER (WHERE on_ne) AS km_ne,
         min(km) FILTER (WHERE on_cc) AS km_cc, min(km) FILTER (WHERE on_dt) AS km_dt
  FROM p GROUP BY row_id
)
SELECT row_id, km_mrt, km_other, km_interchange, km_ew, km_ns, km_ne, km_cc, km_dt
FROM current_sales LEFT JOIN n USING (row_id)
