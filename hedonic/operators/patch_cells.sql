WITH placed AS (SELECT *, row_number() OVER (PARTITION BY family ORDER BY poi_id) AS place FROM amenities),
flagged AS (SELECT *, family = 'malls' AND place = 95 AS mall, family = 'station' AND place = 140 AS station FROM placed)
SELECT * EXCLUDE (place, mall, station) REPLACE (
  CASE WHEN station THEN 'mrt' ELSE kind END AS kind, CASE WHEN mall THEN 1.3670::DOUBLE ELSE lat END AS lat,
  CASE WHEN mall THEN 103.9644::DOUBLE ELSE lng END AS lng, CASE WHEN station THEN 2011 ELSE opening_year END AS opening_year)
FROM flagged
