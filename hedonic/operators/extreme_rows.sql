WITH {current_sales}, {base},
priced AS (SELECT * FROM base WHERE resale_price IS NOT NULL),
m AS (SELECT flat_type, min(resale_price) AS lo FROM priced GROUP BY flat_type)
SELECT p.row_id, p.flat_type, p.resale_price, p.town FROM priced p JOIN m USING (flat_type) WHERE p.resale_price = m.lo
