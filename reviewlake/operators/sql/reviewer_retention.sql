WITH active AS (SELECT DISTINCT user_id, review_year FROM silver_reviews WHERE user_id <> '' AND review_ts >= 788918400000),
cohorts AS (SELECT user_id, min(review_year) AS cohort_year FROM active GROUP BY user_id),
sizes AS (SELECT cohort_year, count(*) AS n FROM cohorts GROUP BY cohort_year)
SELECT cohort_year, review_year - cohort_year AS years_since, any_value(n) AS cohort_reviewers,
       count(*) AS active_reviewers, count(*) / any_value(n) AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_year) GROUP BY cohort_year, review_year - cohort_year
