WITH routed AS ({segment_override}),
ruled AS (
  SELECT *, CASE WHEN both_routed <> baseline THEN 'combined'
                 WHEN market_routed <> baseline AND trimmed_routed <> baseline THEN 'mean_of_two'
                 WHEN market_routed <> baseline THEN 'market' WHEN trimmed_routed <> baseline THEN 'trimmed'
                 ELSE 'baseline' END AS source
  FROM routed
)
SELECT row_id, CASE source WHEN 'combined' THEN both_routed WHEN 'mean_of_two' THEN (market_routed + trimmed_routed) / 2
                           WHEN 'market' THEN market_routed WHEN 'trimmed' THEN trimmed_routed ELSE baseline END AS prediction, source
FROM ruled
