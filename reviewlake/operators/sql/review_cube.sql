SELECT concat_ws(',', CASE WHEN grouping(category) = 0 THEN 'category' END,
                      CASE WHEN grouping(review_year) = 0 THEN 'review_year' END,
                      CASE WHEN grouping(verified_purchase) = 0 THEN 'verified_purchase' END,
                      CASE WHEN grouping(rating_class) = 0 THEN 'rating_class' END) AS grouped_by,
       category, review_year, verified_purchase, rating_class, count(*) AS review_count,
       sum(rating) / count(*) AS average_rating, sum(helpful_vote) AS helpful_votes, count(DISTINCT user_id) AS reviewers
FROM silver_reviews GROUP BY CUBE (category, review_year, verified_purchase, rating_class)
