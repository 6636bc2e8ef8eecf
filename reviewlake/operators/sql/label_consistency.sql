SELECT count(*) FILTER (WHERE sentiment_label IS DISTINCT FROM
         CASE WHEN isnan(rating) THEN 2 WHEN rating >= 4 THEN 1 WHEN rating <= 2 THEN 0 ELSE 2 END) AS inconsistent_labels
FROM silver_reviews
