SELECT rating, count(*) AS review_count,
       ((20000 * count(*) + (SELECT count(*) FROM silver_reviews)) // (2 * (SELECT count(*) FROM silver_reviews))) / 100.0 AS percentage
FROM silver_reviews GROUP BY rating ORDER BY rating DESC
