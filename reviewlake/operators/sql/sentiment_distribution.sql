SELECT sentiment_label, rating_class, count(*) AS count
FROM silver_reviews GROUP BY sentiment_label, rating_class ORDER BY sentiment_label
