WITH {current_sales},
p AS (
  SELECT c.row_id, {km} AS km, r.fuzzy_score > 70 AND r.user_ratings_total > 5 AND r.rating > 4 AS high,
         r.fuzzy_score > 70 AND r.user_ratings_total > 15 AS established
  FROM current_sales c LEFT JOIN amenities a ON a.family = 'hawker' LEFT JOIN amenity_ratings r USING (poi_id)
)
SELECT row_id, min(km) AS km_hawker, min(km) FILTER (WHERE high) AS km_highrating,
       min(km) FILTER (WHERE established) AS km_established
FROM p GROUP BY row_id
