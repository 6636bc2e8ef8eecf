WITH marked AS (
  SELECT asin, review_ts, user_id, rating,
         CASE WHEN review_ts - lag(review_ts) OVER (PARTITION BY asin ORDER BY review_ts) < 86400000 THEN 0 ELSE 1 END AS opens
  FROM silver_reviews WHERE asin <> '' AND review_ts >= 788918400000
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY asin ORDER BY review_ts) AS burst FROM marked
)
SELECT asin, min(review_ts) AS first_ts, max(review_ts) AS last_ts, count(*) AS review_count,
       count(DISTINCT user_id) AS reviewers, avg(rating) AS average_rating
FROM numbered GROUP BY asin, burst HAVING count(*) >= 3
