SELECT a.poi_id, a.name, r.rating,
       CASE WHEN r.rating >= 4.5 THEN 'ge_4_5' WHEN r.rating >= 4.4 THEN '4_4' WHEN r.rating >= 4.3 THEN '4_3'
            WHEN r.rating >= 4.2 THEN '4_2' WHEN r.rating >= 4.1 THEN '4_1' WHEN r.rating >= 4.0 THEN '4_0'
            ELSE 'lt_4_0' END AS bin
FROM amenities a JOIN amenity_ratings r USING (poi_id)
WHERE a.family = 'malls' AND r.fuzzy_score > 70 AND r.user_ratings_total > 5 AND r.rating IS NOT NULL
