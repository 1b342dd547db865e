WITH {current_sales}, {base}, {training_levels}
SELECT r.row_id, [CAST(x IS NOT DISTINCT FROM r.flat_type AS DOUBLE) FOR x IN types]
       || [CAST(x IS NOT DISTINCT FROM r.storey_band AS DOUBLE) FOR x IN bands]
       || [CAST(x IS NOT DISTINCT FROM r.town AS DOUBLE) FOR x IN towns] AS dummies
FROM base r, levels WHERE r.resale_price IS NOT NULL
