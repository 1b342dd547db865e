SELECT 'flat_sales' AS table_name, CAST(row_id AS VARCHAR) AS key_text, count(*) AS n_rows,
       count(DISTINCT (row_id, month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
                       eco_category, lease_commence_date, latitude, longitude, elevation, subzone, planning_area, region,
                       resale_price, reported_at)) AS n_versions
FROM flat_sales GROUP BY row_id HAVING count(*) > 1
UNION ALL
SELECT 'population', subzone || '|' || age_group, count(*), count(DISTINCT (subzone, age_group, count))
FROM population GROUP BY subzone, age_group HAVING count(*) > 1
