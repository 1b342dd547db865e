WITH pop AS (SELECT DISTINCT * FROM population),
tagged AS (
  SELECT subzone, count,
         CASE WHEN age_group IN ('0-4', '5-9', '10-14') THEN 'kids'
              WHEN age_group IN ('15-19', '20-24') THEN 'youth'
              WHEN age_group IN ('25-29', '30-34', '35-39') THEN 'youngads'
              WHEN age_group IN ('40-44', '45-49', '50-54') THEN 'middle'
              WHEN age_group IN ('55-59', '60-64') THEN 'older'
              WHEN age_group IN ('65-69', '70-74', '75-79', '80-84', '85+') THEN 'elderly' END AS cohort
  FROM pop
)
SELECT subzone,
       sum(count) FILTER (WHERE cohort = 'kids') AS kids,
       sum(count) FILTER (WHERE cohort = 'youth') AS youth,
       sum(count) FILTER (WHERE cohort = 'youngads') AS youngads,
       sum(count) FILTER (WHERE cohort = 'middle') AS middle,
       sum(count) FILTER (WHERE cohort = 'older') AS older,
       sum(count) FILTER (WHERE cohort = 'elderly') AS elderly
FROM tagged GROUP BY subzone
