WITH candidates AS (
  SELECT 'silver' AS candidate, rating, text, asin, user_id, review_ts, helpful_vote FROM silver_reviews
  UNION ALL SELECT 'uncleaned', rating, text, asin, user_id, "timestamp", helpful_vote FROM bronze_reviews
), broken AS (
  SELECT candidate, unnest([
    CASE WHEN isnan(rating) OR rating < 1 OR rating > 5 THEN 'invalid_rating' END,
    CASE WHEN rating IS NULL THEN 'missing_rating' END,
    CASE WHEN text IS NULL OR trim(text, ' ') = '' THEN 'missing_text' END,
    CASE WHEN asin IS NULL THEN 'missing_asin' END,
    CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
    CASE WHEN review_ts IS NULL THEN 'missing_timestamp' END,
    CASE WHEN helpful_vote < 0 THEN 'negative_helpful_vote' END]) AS check_name
  FROM candidates
)
SELECT candidate, check_name, count(*) AS failing_rows,
       'cleaned_reviews contains ' || count(*) ||
       CASE WHEN check_name = 'invalid_rating' THEN ' invalid ratings' ELSE ' rows for ' || check_name END AS message
FROM broken WHERE check_name IS NOT NULL GROUP BY candidate, check_name
