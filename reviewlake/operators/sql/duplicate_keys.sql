SELECT user_id, asin, "timestamp", text, count(*) AS occurrences
FROM bronze_reviews GROUP BY user_id, asin, "timestamp", text HAVING count(*) > 1
