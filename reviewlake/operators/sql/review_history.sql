SELECT user_id, asin, review_ts, rating,
       count(*) OVER of_product AS product_reviews, avg(rating) OVER of_product AS product_rating,
       count(*) OVER of_reviewer AS reviewer_reviews, avg(rating) OVER of_reviewer AS reviewer_rating
FROM silver_reviews
WINDOW of_product AS (PARTITION BY asin ORDER BY review_ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       of_reviewer AS (PARTITION BY user_id ORDER BY review_ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
