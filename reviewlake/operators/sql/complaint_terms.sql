WITH judged AS (
  SELECT category, sentiment_label,
         list_distinct(list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda t: t <> '')) AS terms
  FROM silver_reviews WHERE sentiment_label IN (0, 1)
),
totals AS (
  SELECT category, count(*) FILTER (WHERE sentiment_label = 0) AS n, count(*) FILTER (WHERE sentiment_label = 1) AS p
  FROM judged GROUP BY category
),
counts AS (
  SELECT category, term, count(*) FILTER (WHERE sentiment_label = 0) AS neg,
         count(*) FILTER (WHERE sentiment_label = 1) AS pos
  FROM (SELECT category, sentiment_label, unnest(terms) AS term FROM judged) GROUP BY category, term
),
placed AS (
  SELECT c.*, n, p, row_number() OVER (PARTITION BY c.category ORDER BY neg * p - pos * n DESC, term) AS term_rank
  FROM counts c JOIN totals t ON c.category IS NOT DISTINCT FROM t.category
  WHERE neg * p > pos * n AND p > 0
)
SELECT category, term_rank, term, neg, pos, neg / n - pos / p AS share_gap FROM placed WHERE term_rank <= 20
