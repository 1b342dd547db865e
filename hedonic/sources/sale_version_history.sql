WITH records AS (SELECT DISTINCT * FROM flat_sales),
states AS (
  SELECT *, row_number() OVER w AS nth, lag(COLUMNS(* EXCLUDE (row_id, reported_at))) OVER w AS "old_\0"
  FROM records WINDOW w AS (PARTITION BY row_id ORDER BY reported_at)
),
compared AS (
  SELECT *, CASE WHEN nth = 1 THEN [] ELSE list_filter([
    CASE WHEN block IS DISTINCT FROM old_block THEN 'block' END,
    CASE WHEN eco_category IS DISTINCT FROM old_eco_category THEN 'eco_category' END,
    CASE WHEN elevation IS DISTINCT FROM old_elevation THEN 'elevation' END,
    CASE WHEN flat_model IS DISTINCT FROM old_flat_model THEN 'flat_model' END,
    CASE WHEN flat_type IS DISTINCT FROM old_flat_type THEN 'flat_type' END,
    CASE WHEN floor_area_sqm IS DISTINCT FROM old_floor_area_sqm THEN 'floor_area_sqm' END,
    CASE WHEN latitude IS DISTINCT FROM old_latitude THEN 'latitude' END,
    CASE WHEN lease_commence_date IS DISTINCT FROM old_lease_commence_date THEN 'lease_commence_date' END,
    CASE WHEN longitude IS DISTINCT FROM old_longitude THEN 'longitude' END,
    CASE WHEN month IS DISTINCT FROM old_month THEN 'month' END,
    CASE WHEN planning_area IS DISTINCT FROM old_planning_area THEN 'planning_area' END,
    CASE WHEN region IS DISTINCT FROM old_region THEN 'region' END,
    CASE WHEN resale_price IS DISTINCT FROM old_resale_price THEN 'resale_price' END,
    CASE WHEN storey_range IS DISTINCT FROM old_storey_range THEN 'storey_range' END,
    CASE WHEN street_name IS DISTINCT FROM old_street_name THEN 'street_name' END,
    CASE WHEN subzone IS DISTINCT FROM old_subzone THEN 'subzone' END,
    CASE WHEN town IS DISTINCT FROM old_town THEN 'town' END], lambda c: c IS NOT NULL) END AS changed
  FROM states
)
SELECT row_id, row_number() OVER w AS version, reported_at AS valid_from, lead(reported_at) OVER w AS valid_to, changed,
       month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model, eco_category,
       lease_commence_date, latitude, longitude, elevation, subzone, planning_area, region, resale_price
FROM compared WHERE nth = 1 OR len(changed) > 0 WINDOW w AS (PARTITION BY row_id ORDER BY reported_at)
