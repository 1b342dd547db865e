-- Levels of the dummy-encoded columns in training sales, in code order.
levels AS (
  SELECT list(DISTINCT flat_type ORDER BY flat_type) FILTER (WHERE flat_type IS NOT NULL) AS types,
         list(DISTINCT storey_band ORDER BY storey_band) FILTER (WHERE storey_band IS NOT NULL) AS bands,
         list(DISTINCT town ORDER BY town) FILTER (WHERE town IS NOT NULL) AS towns
  FROM base WHERE resale_price IS NOT NULL
)
