SELECT review_year, review_month, count(*) AS monthly_reviews,
       ((CAST(round(200 * sum(rating)) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS avg_rating,
       count(*) FILTER (WHERE verified_purchase) AS verified_count
FROM silver_reviews GROUP BY review_year, review_month ORDER BY review_year, review_month
