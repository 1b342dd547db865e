-- Base features of current sales (used by several reference queries).
base AS (
  SELECT row_id,
         sale_year AS year,
         sale_month AS month_num,
         (sale_month - 1) // 3 + 1 AS quarter,
         lower(trim(town)) AS town,
         regexp_replace(lower(trim(flat_type)), '^([1-5])-room$', '\1 room') AS flat_type,
         {storey_band} AS storey_band,
         floor_area_sqm,
         lease_commence_date,
         sale_year - lease_commence_date AS flat_age,
         resale_price,
         CASE WHEN floor_area_sqm <> 0 THEN resale_price / floor_area_sqm END AS price_per_sqm,
         length(block) - length(replace(block, '4', '')) AS block_fours
  FROM current_sales
)
