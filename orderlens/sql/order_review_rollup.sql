SELECT order_id, review_score, review_count FROM review_agg
