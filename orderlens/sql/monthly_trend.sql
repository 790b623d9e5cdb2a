SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS orders,
  coalesce(sum(payment_value), 0) AS revenue, avg(review_score) AS avg_review,
  avg(is_delayed) AS delay_rate, avg(delivery_days) AS avg_delivery_days
FROM review_mart WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1 ORDER BY 1
