SELECT sentiment_label, max(rating_class) AS sentiment, count(*) AS review_count,
       ((CAST(round(200 * sum(rating)) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS avg_rating,
       CAST((2 * sum(word_count) + count(*)) // (2 * count(*)) AS DOUBLE) AS avg_words
FROM silver_reviews GROUP BY sentiment_label ORDER BY sentiment_label
