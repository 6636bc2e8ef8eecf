SELECT asin, count(*) AS approx_reviews
FROM silver_reviews WHERE asin <> '' GROUP BY asin
HAVING count(*) >= 0.01 * (SELECT count(*) FROM silver_reviews)
