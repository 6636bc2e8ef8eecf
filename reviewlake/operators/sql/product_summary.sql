SELECT asin, category, avg(rating) AS average_rating, count(*) AS review_count,
       CAST(sum(helpful_vote) AS BIGINT) AS helpful_votes
FROM silver_reviews GROUP BY asin, category
