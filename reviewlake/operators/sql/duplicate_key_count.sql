SELECT count(*) AS duplicate_key_count FROM (
  SELECT 1 FROM bronze_reviews
  WHERE user_id IS NOT NULL AND asin IS NOT NULL AND "timestamp" IS NOT NULL AND text IS NOT NULL
  GROUP BY user_id, asin, "timestamp", text HAVING count(*) > 1)
