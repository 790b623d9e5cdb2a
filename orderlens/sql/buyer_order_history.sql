SELECT customer_unique_id, count(*) AS orders, min(order_purchase_timestamp) AS first_purchase,
  max(order_purchase_timestamp) AS last_purchase, coalesce(sum(payment_value), 0) AS total_paid,
  avg(review_score) AS avg_review_score, count(*) >= 2 AS repeat_buyer
FROM review_mart WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
