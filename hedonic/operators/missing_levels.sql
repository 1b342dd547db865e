WITH {current_sales}, {base},
train AS (
  SELECT unnest(['town', 'flat_type', 'storey_band', 'flat_model']) AS column_name,
         unnest([b.town, b.flat_type, b.storey_band, c.flat_model]) AS level
  FROM base b JOIN current_sales c USING (row_id) WHERE b.resale_price IS NOT NULL
),
score AS (
  SELECT unnest(['town', 'flat_type', 'storey_band', 'flat_model']) AS column_name,
         unnest([lower(trim(town)), regexp_replace(lower(trim(flat_type)), '^([1-5])-room$', '\1 room'),
                 {storey_band}, flat_model]) AS level
  FROM valuation_requests
)
SELECT *, 'train_only' AS direction FROM (FROM train EXCEPT FROM score) WHERE level IS NOT NULL
UNION ALL
SELECT *, 'score_only' FROM (FROM score EXCEPT FROM train) WHERE level IS NOT NULL
