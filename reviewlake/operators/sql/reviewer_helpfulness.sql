SELECT user_id, CAST(sum(helpful_vote) AS BIGINT) AS helpful_votes, count(*) AS review_count,
       ((CAST(round(200 * sum(rating)) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS average_rating
FROM silver_reviews GROUP BY user_id
ORDER BY helpful_votes DESC, review_count DESC, user_id LIMIT 20
