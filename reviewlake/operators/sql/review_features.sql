WITH d AS (
  SELECT *, DATE '1970-01-01' + CAST(("timestamp" - ((("timestamp" % 86400000) + 86400000) % 86400000))
                                     // 86400000 AS INTEGER) AS day,
         greatest(coalesce(helpful_vote, 0), 0) AS votes
  FROM bronze_reviews)
SELECT rating, title, text, asin, parent_asin, user_id, "timestamp", helpful_vote, verified_purchase, category,
  CAST(CASE WHEN rating IS NULL THEN NULL WHEN isnan(rating) THEN 2 WHEN rating >= 4 THEN 1
            WHEN rating <= 2 THEN 0 ELSE 2 END AS INTEGER) AS sentiment_label,
  CASE WHEN rating IS NULL THEN NULL WHEN isnan(rating) THEN 'neutral' WHEN rating >= 4 THEN 'positive'
       WHEN rating <= 2 THEN 'negative' ELSE 'neutral' END AS rating_class,
  CAST(length(text) AS INTEGER) AS review_length,
  CAST(coalesce(len(regexp_extract_all(text, '[^ \t\n\r\f\v]+')), 0) AS INTEGER) AS word_count,
  CASE WHEN votes >= 25 THEN 'high' WHEN votes >= 5 THEN 'medium' WHEN votes >= 1 THEN 'low' ELSE 'none' END
    AS helpful_vote_bucket,
  CAST(CASE WHEN verified_purchase THEN 1 ELSE 0 END AS INTEGER) AS verified_purchase_int,
  day AS review_date, CAST(year(day) AS INTEGER) AS review_year, CAST(month(day) AS INTEGER) AS review_month
FROM d
