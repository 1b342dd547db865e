WITH names AS ({feature_dictionary})
SELECT poi_id, family, n.name, n."column"
FROM names n JOIN amenity_ratings r USING (poi_id)
WHERE r.fuzzy_score > 70 AND (family = 'hawker' AND r.user_ratings_total > 15
                              OR family = 'malls' AND r.user_ratings_total > 5 AND r.rating >= 4.4)
