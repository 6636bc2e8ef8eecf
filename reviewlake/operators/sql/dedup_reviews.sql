SELECT rating, title, text, asin, parent_asin, user_id, "timestamp", helpful_vote, verified_purchase, category
FROM ranked WHERE survivor_rank = 1
