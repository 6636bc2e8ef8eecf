SELECT count(*) AS review_count, count(rating) AS rated_review_count,
  CASE WHEN bool_or(isnan(rating)) THEN CAST('NaN' AS DOUBLE)
       WHEN count(rating) = 0 THEN 0.0
       ELSE ((CAST(round(200 * sum(rating)) AS BIGINT) + count(rating)) // (2 * count(rating))) / 100.0 END
    AS average_rating
FROM bronze_reviews
