WITH r AS (
  SELECT DISTINCT ON (list_name, entry_no) * FROM school_rankings
),
v AS (
  SELECT list_name, entry_no, school, CASE WHEN vacancy <> 0 THEN registered / vacancy END AS ratio
  FROM r WHERE starts_with(list_name, 'phase_')
)
SELECT list_name, rank, entry_no, school, ratio FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY list_name ORDER BY ratio DESC, entry_no) AS INTEGER) AS rank
  FROM v WHERE ratio IS NOT NULL
) WHERE rank <= 50
