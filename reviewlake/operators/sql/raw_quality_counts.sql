SELECT count(*) FILTER (WHERE isnan(rating) OR rating < 1 OR rating > 5) AS invalid_rating,
       count(*) FILTER (WHERE "timestamp" IS NULL OR "timestamp" <= 0) AS invalid_timestamp,
       count(*) FILTER (WHERE helpful_vote < 0) AS negative_helpful_vote,
       count(*) FILTER (WHERE text IS NULL OR trim(text, ' ') = '') AS null_review_text
FROM bronze_reviews
