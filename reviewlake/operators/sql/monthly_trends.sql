SELECT review_year, review_month, count(*) AS review_count,
       ((CAST(round(200 * sum(rating)) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS average_rating
FROM silver_reviews GROUP BY review_year, review_month ORDER BY review_year, review_month
