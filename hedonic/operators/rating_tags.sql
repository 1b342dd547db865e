WITH t AS (
  SELECT a.poi_id, a.family, a.name, r.rating, r.user_ratings_total, r.fuzzy_score, r.business_status,
         coalesce(r.fuzzy_score > 70 AND r.user_ratings_total > 5 AND r.rating > 4, false) AS high_rating,
         coalesce(r.fuzzy_score > 70 AND r.user_ratings_total > 15, false) AS established
  FROM amenities a LEFT JOIN amenity_ratings r USING (poi_id)
  WHERE a.family IN ('hawker', 'malls')
)
SELECT *, list_filter(['highrating', 'established'], lambda x, i: (i = 1 AND high_rating) OR (i = 2 AND established)) AS tags
FROM t
