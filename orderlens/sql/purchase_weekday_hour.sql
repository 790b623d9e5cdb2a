SELECT isodow(order_purchase_timestamp) AS purchase_weekday,
  dayname(order_purchase_timestamp) AS weekday_name,
  hour(order_purchase_timestamp) AS purchase_hour,
  count(*) AS orders, coalesce(sum(payment_value), 0) AS revenue, avg(review_score) AS avg_review,
  avg(is_delayed) AS delay_rate, avg(delivery_days) AS avg_delivery_days
FROM review_mart WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 3
