SELECT asin, count(*) AS count FROM bronze_reviews
WHERE asin IS NOT NULL AND asin <> '' GROUP BY asin ORDER BY count DESC, asin LIMIT 10
