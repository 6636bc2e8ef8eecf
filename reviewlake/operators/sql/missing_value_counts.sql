SELECT field, missing_count FROM (
  SELECT 1 AS pos, 'rating' AS field, count(*) FILTER (WHERE rating IS NULL) AS missing_count FROM bronze_reviews
  UNION ALL SELECT 2, 'text', count(*) FILTER (WHERE text IS NULL OR text = '') FROM bronze_reviews
  UNION ALL SELECT 3, 'asin', count(*) FILTER (WHERE asin IS NULL OR asin = '') FROM bronze_reviews
  UNION ALL SELECT 4, 'user_id', count(*) FILTER (WHERE user_id IS NULL OR user_id = '') FROM bronze_reviews
  UNION ALL SELECT 5, 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM bronze_reviews)
ORDER BY pos
