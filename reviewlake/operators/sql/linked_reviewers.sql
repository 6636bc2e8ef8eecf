WITH reviewed AS (SELECT DISTINCT user_id, asin FROM silver_reviews WHERE user_id <> '' AND asin <> ''),
sizes AS (SELECT user_id, count(*) AS n FROM reviewed GROUP BY user_id)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products, any_value(x.n) AS products_a, any_value(y.n) AS products_b
FROM reviewed a JOIN reviewed b ON a.asin = b.asin AND a.user_id < b.user_id
JOIN sizes x ON x.user_id = a.user_id JOIN sizes y ON y.user_id = b.user_id
GROUP BY a.user_id, b.user_id HAVING count(*) >= 5
