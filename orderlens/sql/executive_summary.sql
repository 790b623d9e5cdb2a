SELECT
  (SELECT count(*) FROM shop_orders) AS orders,
  (SELECT count(*) FROM shop_orders WHERE order_status = 'delivered') AS delivered_orders,
  (SELECT count(*) FROM order_items) AS items,
  (SELECT count(DISTINCT customer_unique_id) FROM buyers) AS unique_customers,
  (SELECT count(DISTINCT seller_id) FROM merchants) AS sellers,
  (SELECT count(DISTINCT product_id) FROM products) AS products,
  (SELECT coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) FROM order_items) AS total_gmv,
  (SELECT avg(payment_value) FROM review_mart) AS avg_order_value,
  (SELECT avg(review_score) FROM review_mart) AS avg_review_score,
  (SELECT avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) FROM review_mart) AS low_review_rate,
  (SELECT avg(is_delayed) FROM review_mart WHERE order_status = 'delivered') AS delay_rate,
  (SELECT avg(delivery_days) FROM review_mart WHERE order_status = 'delivered') AS avg_delivery_days
