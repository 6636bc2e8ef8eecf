SELECT * FROM silver_reviews
