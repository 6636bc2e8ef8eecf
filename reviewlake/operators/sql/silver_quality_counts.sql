SELECT count(*) FILTER (WHERE isnan(rating) OR rating < 1 OR rating > 5) AS invalid_rating,
       count(*) FILTER (WHERE rating IS NULL) AS missing_rating,
       count(*) FILTER (WHERE text IS NULL OR trim(text, ' ') = '') AS missing_text,
       count(*) FILTER (WHERE asin IS NULL) AS missing_asin,
       count(*) FILTER (WHERE user_id IS NULL) AS missing_user_id,
       count(*) FILTER (WHERE review_ts IS NULL) AS missing_timestamp,
       count(*) FILTER (WHERE helpful_vote < 0) AS negative_helpful_vote
FROM silver_reviews
