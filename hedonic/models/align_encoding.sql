WITH {current_sales}, {base}, {training_levels},
r AS (
  SELECT row_id, lower(trim(town)) AS town, regexp_replace(lower(trim(flat_type)), '^([1-5])-room$', '\1 room') AS flat_type,
         {storey_band} AS storey_band
  FROM valuation_requests
)
SELECT r.row_id, [CAST(x IS NOT DISTINCT FROM r.flat_type AS DOUBLE) FOR x IN types]
       || [CAST(x IS NOT DISTINCT FROM r.storey_band AS DOUBLE) FOR x IN bands]
       || [CAST(x IS NOT DISTINCT FROM r.town AS DOUBLE) FOR x IN towns] AS dummies
FROM r, levels
