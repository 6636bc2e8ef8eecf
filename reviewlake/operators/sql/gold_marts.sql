SELECT 'product_summary' AS dataset, (SELECT count(*) FROM (SELECT DISTINCT asin, category FROM silver_reviews)) AS row_count
UNION ALL SELECT 'rating_distribution', (SELECT count(DISTINCT rating) FROM silver_reviews)
UNION ALL SELECT 'sentiment_distribution', (SELECT count(*) FROM (SELECT DISTINCT sentiment_label, rating_class FROM silver_reviews))
UNION ALL SELECT 'monthly_review_trends', (SELECT count(*) FROM (SELECT DISTINCT review_year, review_month FROM silver_reviews))
UNION ALL SELECT 'verified_purchase_summary', (SELECT count(*) FROM (SELECT DISTINCT verified_purchase FROM silver_reviews))
UNION ALL SELECT 'ml_training_data', (SELECT count(*) FROM silver_reviews WHERE sentiment_label <> 2)
