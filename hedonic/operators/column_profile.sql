WITH long AS (
  SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM flat_sales)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
kinds AS (SELECT column_name, data_type FROM (DESCRIBE flat_sales) t(column_name, data_type, a, b, c, d)),
profile AS (
  SELECT column_name, count(*) FILTER (WHERE value IS NULL OR trim(value) = '') AS n_missing,
         count(DISTINCT value) FILTER (WHERE trim(value) <> '') AS n_distinct,
         coalesce(bool_and(regexp_full_match(value, '[0-9]{4}-[0-9]{2}')) FILTER (WHERE trim(value) <> ''), true) AS all_months
  FROM long GROUP BY column_name
)
SELECT column_name, n_missing, n_distinct,
       CASE WHEN n_distinct = 2 THEN 'binary' WHEN data_type IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN 'numeric'
            WHEN starts_with(data_type, 'TIMESTAMP') THEN 'date' WHEN all_months THEN 'year-month' ELSE 'text' END AS kind
FROM profile JOIN kinds USING (column_name)
