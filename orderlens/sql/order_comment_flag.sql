SELECT order_id, has_review_comment FROM review_agg
