WITH labelled AS (SELECT text, sentiment_label FROM silver_reviews WHERE sentiment_label IS NOT NULL),
label_ranks AS (
  SELECT sentiment_label,
         CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(sentiment_label AS VARCHAR)) - 1 AS DOUBLE) AS label
  FROM labelled GROUP BY sentiment_label)
SELECT l.text, l.sentiment_label, r.label FROM labelled l JOIN label_ranks r USING (sentiment_label)
