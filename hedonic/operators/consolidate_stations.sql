WITH g AS (
  SELECT min(poi_id) AS poi_id, name, kind,
         string_agg(codes, '/' ORDER BY poi_id) AS codes,
         avg(lat) AS lat, avg(lng) AS lng, min(opening_year) AS opening_year
  FROM amenities WHERE family = 'station' GROUP BY name, kind
)
SELECT poi_id, name, kind, codes, lat, lng, opening_year,
       (CASE WHEN codes IS NULL OR codes = '' THEN 0 ELSE len(string_split(codes, '/')) END)::INTEGER AS n_lines,
       (CASE WHEN codes IS NULL OR codes = '' THEN 0 ELSE len(string_split(codes, '/')) END) > 1 AS interchange,
       coalesce(contains(codes, 'EW'), false) AS on_ew, coalesce(contains(codes, 'NS'), false) AS on_ns,
       coalesce(contains(codes, 'NE'), false) AS on_ne, coalesce(contains(codes, 'CC'), false) AS on_cc,
       coalesce(contains(codes, 'DT'), false) AS on_dt
FROM g
