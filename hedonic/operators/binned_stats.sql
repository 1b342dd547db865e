WITH {current_sales}, {base},
r AS (SELECT floor_area_sqm AS x, resale_price AS y FROM base WHERE floor_area_sqm IS NOT NULL AND resale_price IS NOT NULL),
lim AS (SELECT min(x) AS lo, max(x) AS hi FROM r),
b AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 10.0)) AS INTEGER) + 1, 10) END AS bin, y, lo, hi
  FROM r, lim
)
SELECT bin, CASE WHEN any_value(hi) = any_value(lo) THEN any_value(lo)
                 ELSE any_value(lo) + (bin - 0.5) * ((any_value(hi) - any_value(lo)) / 10.0) END AS centre,
       count(*) AS n, avg(y) AS mean_price, stddev_pop(y) AS sd_price
FROM b GROUP BY bin
