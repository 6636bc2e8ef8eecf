SELECT * FROM silver_reviews WHERE review_year >= 2023
