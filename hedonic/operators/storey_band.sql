CASE storey_range
  WHEN '01 to 03' THEN '01 to 06' WHEN '01 to 05' THEN '01 to 06' WHEN '04 to 06' THEN '01 to 06'
  WHEN '07 to 09' THEN '06 to 10'
  WHEN '10 to 12' THEN '10 to 15' WHEN '11 to 15' THEN '10 to 15' WHEN '13 to 15' THEN '10 to 15'
  WHEN '16 to 18' THEN '16 to 21' WHEN '16 to 20' THEN '16 to 21' WHEN '19 to 21' THEN '16 to 21'
  WHEN '22 to 24' THEN '21 to 25'
  WHEN '25 to 27' THEN '25 to 30' WHEN '26 to 30' THEN '25 to 30' WHEN '28 to 30' THEN '25 to 30'
  WHEN '31 to 33' THEN '31 to 36' WHEN '31 to 35' THEN '31 to 36' WHEN '34 to 36' THEN '31 to 36'
  WHEN '37 to 39' THEN '36 to 40'
  WHEN '40 to 42' THEN '40 to 45' WHEN '43 to 45' THEN '40 to 45'
  WHEN '46 to 48' THEN '46 to 51' WHEN '49 to 51' THEN '46 to 51'
  ELSE storey_range END
