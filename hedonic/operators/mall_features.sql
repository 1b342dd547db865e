WITH {current_sales}, bins AS ({rating_bins}),
p AS (
  SELECT c.row_id, {km} AS km, b.bin, r.fuzzy_score > 70 AND r.user_ratings_total > 15 AS established
  FROM current_sales c LEFT JOIN amenities a ON a.family = 'malls'
  LEFT JOIN amenity_ratings r USING (poi_id) LEFT JOIN bins b USING (poi_id)
)
SELECT row_id, min(km) AS km_malls,
       min(km) FILTER (WHERE bin = 'ge_4_5') AS km_bin_ge_4_5, min(km) FILTER (WHERE bin = '4_4') AS km_bin_4_4,
       min(km) FILTER (WHERE bin = '4_3') AS km_bin_4_3, min(km) FILTER (WHERE bin = '4_2') AS km_bin_4_2,
       min(km) FILTER (WHERE bin = '4_1') AS km_bin_4_1, min(km) FILTER (WHERE bin = '4_0') AS km_bin_4_0,
       min(km) FILTER (WHERE bin = 'lt_4_0') AS km_bin_lt_4_0, min(km) FILTER (WHERE established) AS km_established
FROM p GROUP BY row_id
