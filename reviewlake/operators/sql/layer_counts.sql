SELECT (SELECT count(*) FROM bronze_reviews) AS raw_review_count,
       (SELECT count(*) FROM silver_reviews) AS cleaned_review_count
