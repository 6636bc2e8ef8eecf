SELECT rating, count(*) AS count FROM silver_reviews GROUP BY rating ORDER BY rating
