WITH n AS (SELECT count(*) AS rows FROM bronze_reviews),
parts AS (
  SELECT 1 AS pos, 'rating' AS metric, count(rating) AS part FROM bronze_reviews
  UNION ALL SELECT 2, 'title', count(title) FROM bronze_reviews
  UNION ALL SELECT 3, 'text', count(text) FROM bronze_reviews
  UNION ALL SELECT 4, 'asin', count(asin) FROM bronze_reviews
  UNION ALL SELECT 5, 'parent_asin', count(parent_asin) FROM bronze_reviews
  UNION ALL SELECT 6, 'user_id', count(user_id) FROM bronze_reviews
  UNION ALL SELECT 7, 'timestamp', count("timestamp") FROM bronze_reviews
  UNION ALL SELECT 8, 'helpful_vote', count(helpful_vote) FROM bronze_reviews
  UNION ALL SELECT 9, 'verified_purchase', count(verified_purchase) FROM bronze_reviews
  UNION ALL SELECT 10, 'category', count(category) FROM bronze_reviews
  UNION ALL SELECT 11, 'quality_score', count(*) FROM silver_reviews)
SELECT metric,
       CASE WHEN (SELECT rows FROM n) = 0 THEN 0.0
            ELSE ((20000 * part + (SELECT rows FROM n)) // (2 * (SELECT rows FROM n))) / 100.0 END AS percent
FROM parts
