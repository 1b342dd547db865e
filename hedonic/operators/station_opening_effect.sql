WITH {current_sales}, {base}, {flats_by_month}, stations AS ({consolidate_stations}),
opened AS (
  SELECT poi_id, name, opening_year, lat AS latitude, lng AS longitude FROM stations
  WHERE kind = 'mrt' AND lat IS NOT NULL AND lng IS NOT NULL AND opening_year IS NOT NULL
),
pairs AS (
  SELECT c.poi_id, {km} AS km, a.year - c.opening_year AS since, a.price_per_sqm AS price
  FROM opened c JOIN sold a ON abs(a.year - c.opening_year) BETWEEN 1 AND 3 AND a.price_per_sqm IS NOT NULL
),
sums AS (
  SELECT poi_id,
         count(*) FILTER (WHERE km <= 1 AND since < 0) AS n_near_before, count(*) FILTER (WHERE km <= 1 AND since > 0) AS n_near_after,
         count(*) FILTER (WHERE km > 1 AND since < 0) AS n_ring_before, count(*) FILTER (WHERE km > 1 AND since > 0) AS n_ring_after,
         avg(price) FILTER (WHERE km <= 1 AND since > 0) / nullif(avg(price) FILTER (WHERE km <= 1 AND since < 0), 0) AS near_change,
         avg(price) FILTER (WHERE km > 1 AND since > 0) / nullif(avg(price) FILTER (WHERE km > 1 AND since < 0), 0) AS ring_change
  FROM pairs WHERE km <= 2 GROUP BY poi_id
)
SELECT poi_id, name, opening_year, coalesce(n_near_before, 0) AS n_near_before, coalesce(n_near_after, 0) AS n_near_after,
       coalesce(n_ring_before, 0) AS n_ring_before, coalesce(n_ring_after, 0) AS n_ring_after,
       near_change, ring_change, near_change / nullif(ring_change, 0) - 1 AS effect
FROM opened LEFT JOIN sums USING (poi_id)
