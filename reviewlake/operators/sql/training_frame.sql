SELECT text, sentiment_label FROM silver_reviews
WHERE text IS NOT NULL AND sentiment_label IS NOT NULL AND sentiment_label <> 2
