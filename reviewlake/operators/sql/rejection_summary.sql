SELECT invalid_reason, count(*) AS rejected_rows,
       ((20000 * count(*) + (SELECT count(*) FROM bronze_reviews)) // (2 * (SELECT count(*) FROM bronze_reviews))) / 100.0
         AS percent_of_bronze
FROM tagged WHERE invalid_reason IS NOT NULL GROUP BY invalid_reason
ORDER BY list_position(['missing_rating', 'invalid_rating', 'missing_review_text', 'missing_product_id',
  'missing_user_id', 'invalid_timestamp', 'negative_helpful_vote', 'invalid_verified_purchase',
  'missing_helpful_vote', 'empty_after_cleaning'], invalid_reason)
