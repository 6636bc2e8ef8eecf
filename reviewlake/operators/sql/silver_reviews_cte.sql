-- Silver reviews over bronze_reviews, written for DuckDB as an independent
-- statement of the validation, deduplication, cleaning and enrichment rules.
WITH cleaned AS (
  SELECT *,
    lower(trim(regexp_replace(regexp_replace(text, '<[^>]+>', ' ', 'g'),
                              '[ \t\n\r\f\v]+', ' ', 'g'), ' ')) AS clean_text
  FROM bronze_reviews
), tagged AS (
  SELECT *,
    CASE
      WHEN rating IS NULL THEN 'missing_rating'
      WHEN isnan(rating) OR rating < 1 OR rating > 5 THEN 'invalid_rating'
      WHEN text IS NULL OR trim(text, ' ') = '' THEN 'missing_review_text'
      WHEN asin IS NULL THEN 'missing_product_id'
      WHEN user_id IS NULL THEN 'missing_user_id'
      WHEN "timestamp" IS NULL THEN 'invalid_timestamp'
      WHEN helpful_vote < 0 THEN 'negative_helpful_vote'
      WHEN verified_purchase IS NULL THEN 'invalid_verified_purchase'
      WHEN helpful_vote IS NULL THEN 'missing_helpful_vote'
      WHEN clean_text = '' THEN 'empty_after_cleaning'
    END AS invalid_reason
  FROM cleaned
), ranked AS (
  SELECT *,
    row_number() OVER (
      PARTITION BY user_id, asin, "timestamp", text
      ORDER BY helpful_vote DESC, rating DESC, title ASC NULLS FIRST,
               category ASC NULLS FIRST, parent_asin ASC NULLS FIRST,
               verified_purchase ASC) AS survivor_rank
  FROM tagged
  WHERE invalid_reason IS NULL
), dated AS (
  SELECT *,
    DATE '1970-01-01' + CAST(("timestamp" - ((("timestamp" % 86400000) + 86400000) % 86400000))
                             // 86400000 AS INTEGER) AS day
  FROM ranked
  WHERE survivor_rank = 1
), silver_reviews AS (
  SELECT
    rating,
    trim(title, ' ') AS title,
    clean_text AS text,
    asin,
    parent_asin,
    user_id,
    "timestamp" AS review_ts,
    helpful_vote,
    verified_purchase,
    category,
    CAST(CASE WHEN rating >= 4 THEN 1 WHEN rating <= 2 THEN 0 ELSE 2 END AS INTEGER) AS sentiment_label,
    CASE WHEN rating >= 4 THEN 'positive' WHEN rating <= 2 THEN 'negative' ELSE 'neutral' END AS rating_class,
    CAST(length(clean_text) AS INTEGER) AS review_length,
    CAST(len(regexp_extract_all(clean_text, '[^ \t\n\r\f\v]+')) AS INTEGER) AS word_count,
    CASE WHEN helpful_vote >= 25 THEN 'high' WHEN helpful_vote >= 5 THEN 'medium'
         WHEN helpful_vote >= 1 THEN 'low' ELSE 'none' END AS helpful_vote_bucket,
    CAST(CASE WHEN verified_purchase THEN 1 ELSE 0 END AS INTEGER) AS verified_purchase_int,
    CAST(day AS VARCHAR) AS review_date,
    CAST(year(day) AS INTEGER) AS review_year,
    CAST(month(day) AS INTEGER) AS review_month
  FROM dated
)
