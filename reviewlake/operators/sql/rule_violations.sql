WITH cells AS (
  SELECT 'rating' AS column_name, rating AS num, CAST(NULL AS VARCHAR) AS str, rating IS NULL AS is_null FROM bronze_reviews
  UNION ALL SELECT 'title', NULL, title, title IS NULL FROM bronze_reviews
  UNION ALL SELECT 'text', NULL, text, text IS NULL FROM bronze_reviews
  UNION ALL SELECT 'asin', NULL, asin, asin IS NULL FROM bronze_reviews
  UNION ALL SELECT 'parent_asin', NULL, parent_asin, parent_asin IS NULL FROM bronze_reviews
  UNION ALL SELECT 'user_id', NULL, user_id, user_id IS NULL FROM bronze_reviews
  UNION ALL SELECT 'timestamp', CAST("timestamp" AS DOUBLE), NULL, "timestamp" IS NULL FROM bronze_reviews
  UNION ALL SELECT 'helpful_vote', CAST(helpful_vote AS DOUBLE), NULL, helpful_vote IS NULL FROM bronze_reviews
  UNION ALL SELECT 'verified_purchase', NULL, NULL, verified_purchase IS NULL FROM bronze_reviews
  UNION ALL SELECT 'category', NULL, category, category IS NULL FROM bronze_reviews
)
SELECT r.rule_name, r.column_name, r.check_kind,
  count(*) FILTER (WHERE CASE r.check_kind
    WHEN 'required' THEN c.is_null
    WHEN 'range' THEN NOT c.is_null AND (isnan(c.num) OR c.num < coalesce(r.min_value, '-inf'::DOUBLE)
                                         OR c.num > coalesce(r.max_value, 'inf'::DOUBLE))
    WHEN 'min_length' THEN NOT c.is_null AND length(c.str) < r.min_value
    WHEN 'min_words' THEN NOT c.is_null AND len(regexp_extract_all(c.str, '[^ \t\n\r\f\v]+')) < r.min_value
  END) AS violations
FROM quality_rules r JOIN cells c ON c.column_name = r.column_name
WHERE r.enabled
GROUP BY r.rule_name, r.column_name, r.check_kind
