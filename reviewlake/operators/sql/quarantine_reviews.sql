SELECT rating, title, text, asin, parent_asin, user_id, "timestamp", helpful_vote, verified_purchase, category,
       invalid_reason
FROM tagged WHERE invalid_reason IS NOT NULL
