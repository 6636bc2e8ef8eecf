SELECT category, review_year, count(*) AS review_count,
       count(*) FILTER (WHERE verified_purchase) / count(*) AS verified_share,
       sum(rating) / count(*) AS average_rating
FROM silver_reviews GROUP BY category, review_year
