SELECT asin,
       ((CAST(round(200 * sum(rating)) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS average_rating,
       count(*) AS review_count, CAST(sum(helpful_vote) AS BIGINT) AS helpful_votes
FROM silver_reviews GROUP BY asin
ORDER BY review_count DESC, helpful_votes DESC, asin LIMIT 10
