SELECT asin, count(*) AS review_count,
       ((CAST(round(200 * sum(rating)) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS avg_rating,
       CAST(sum(helpful_vote) AS BIGINT) AS total_helpful_votes, max(review_date) AS latest_review
FROM silver_reviews GROUP BY asin HAVING count(*) >= 10
ORDER BY avg_rating DESC, review_count DESC, asin LIMIT 100
