SELECT count(*) AS total_reviews, avg(rating) AS average_rating,
       count(*) FILTER (WHERE sentiment_label = 0) AS negative_reviews,
       count(*) FILTER (WHERE sentiment_label = 1) AS positive_reviews,
       count(*) FILTER (WHERE sentiment_label = 2) AS neutral_reviews
FROM silver_reviews
