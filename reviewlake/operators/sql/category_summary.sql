SELECT category, count(*) AS total_reviews,
       ((CAST(round(200 * sum(rating)) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS average_rating,
       CAST(sum(helpful_vote) AS BIGINT) AS helpful_votes
FROM silver_reviews GROUP BY category
