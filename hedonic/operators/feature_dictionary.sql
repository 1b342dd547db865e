WITH short AS (
  SELECT poi_id, family, name,
         CASE WHEN contains(name, ' ') THEN array_to_string(list_transform(string_split(name, ' '), lambda t:
           CASE WHEN regexp_full_match(t, '[0-9]+') THEN t WHEN regexp_matches(t, '^[A-Z]') THEN t[1] ELSE '' END), '')
         ELSE name END AS abbr
  FROM amenities
),
named AS (
  SELECT *, abbr || CASE WHEN poi_id > min(poi_id) OVER (PARTITION BY family, abbr) THEN 'V' || poi_id ELSE '' END AS full_label
  FROM short
)
SELECT poi_id, family, name, regexp_replace(full_label, '[^A-Za-z0-9]', '', 'g') AS label,
       family || '_' || regexp_replace(full_label, '[^A-Za-z0-9]', '', 'g') AS "column"
FROM named
