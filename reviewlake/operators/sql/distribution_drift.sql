WITH cur AS (
  SELECT 'rating' AS histogram, CAST(rating AS VARCHAR) AS key, count(*) AS n FROM silver_reviews GROUP BY 2
  UNION ALL SELECT 'category', category, count(*) FROM silver_reviews GROUP BY 2
  UNION ALL SELECT 'helpful_vote_bucket', helpful_vote_bucket, count(*) FROM silver_reviews GROUP BY 2
  UNION ALL SELECT 'verified_purchase', CAST(verified_purchase AS VARCHAR), count(*) FROM silver_reviews GROUP BY 2
  UNION ALL SELECT 'sentiment_label', CAST(sentiment_label AS VARCHAR), count(*) FROM silver_reviews GROUP BY 2
  UNION ALL SELECT 'review_year', CAST(review_year AS VARCHAR), count(*) FROM silver_reviews GROUP BY 2
), named AS (SELECT * FROM cur WHERE histogram IN (SELECT histogram FROM drift_baseline))
SELECT coalesce(c.histogram, b.histogram) AS histogram,
       CASE WHEN c.histogram IS NOT NULL THEN c.key ELSE b.key END AS key,
       coalesce(c.n, 0) AS current_count, CAST(coalesce(b.count, 0) AS BIGINT) AS baseline_count,
       coalesce(c.n, 0) - coalesce(b.count, 0) AS delta
FROM named c FULL OUTER JOIN drift_baseline b
  ON c.histogram = b.histogram AND c.key IS NOT DISTINCT FROM b.key
