SELECT (SELECT count(*) FROM bronze_reviews) AS input_rows,
       (SELECT count(*) FROM silver_reviews) AS output_rows,
       (SELECT count(*) FROM tagged WHERE invalid_reason IS NOT NULL) AS rejected_rows,
       (SELECT count(*) FROM tagged WHERE invalid_reason IS NULL) - (SELECT count(*) FROM silver_reviews) AS duplicates_removed,
       (SELECT count(*) FROM (SELECT 1 FROM bronze_reviews
          WHERE user_id IS NOT NULL AND asin IS NOT NULL AND "timestamp" IS NOT NULL AND text IS NOT NULL
          GROUP BY user_id, asin, "timestamp", text HAVING count(*) > 1)) AS duplicate_keys
