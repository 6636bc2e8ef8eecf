WITH b AS (SELECT count(*) AS total,
    count(*) FILTER (WHERE text IS NULL OR trim(text, ' ') = '') AS null_review_text,
    count(*) FILTER (WHERE isnan(rating) OR rating < 1 OR rating > 5) AS invalid_rating,
    count(*) FILTER (WHERE "timestamp" IS NULL OR "timestamp" <= 0) AS invalid_timestamp,
    count(*) FILTER (WHERE helpful_vote < 0) AS negative_helpful_vote FROM bronze_reviews),
s AS (SELECT count(*) AS valid,
    count(*) FILTER (WHERE isnan(rating) OR rating < 1 OR rating > 5) AS clean_invalid_rating,
    count(*) FILTER (WHERE isnan(rating) OR rating < 1 OR rating > 5 OR rating IS NULL OR text IS NULL
                     OR trim(text, ' ') = '' OR asin IS NULL OR user_id IS NULL OR review_ts IS NULL
                     OR helpful_vote < 0) AS defects FROM silver_reviews),
d AS (SELECT count(*) AS dup FROM (SELECT 1 FROM bronze_reviews
      WHERE user_id IS NOT NULL AND asin IS NOT NULL AND "timestamp" IS NOT NULL AND text IS NOT NULL
      GROUP BY user_id, asin, "timestamp", text HAVING count(*) > 1))
SELECT (SELECT total FROM b) AS total_records,
       (SELECT valid FROM s) AS valid_records,
       greatest((SELECT total FROM b) - (SELECT valid FROM s), 0) AS invalid_records,
       (SELECT null_review_text FROM b) AS null_review_text,
       (SELECT invalid_rating FROM b) AS invalid_rating,
       (SELECT clean_invalid_rating FROM s) AS clean_invalid_rating,
       (SELECT dup FROM d) AS duplicate_records,
       (SELECT invalid_timestamp FROM b) AS invalid_timestamp,
       (SELECT negative_helpful_vote FROM b) AS negative_helpful_vote,
       CASE WHEN (SELECT total FROM b) = 0 OR (SELECT valid FROM s) = 0 OR (SELECT defects FROM s) > 0
            THEN 'failed' ELSE 'passed' END AS status
