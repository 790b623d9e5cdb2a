SELECT customer_state, count(*) AS orders,
  avg(date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400.0) AS avg_delivery_days,
  avg(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1.0 ELSE 0.0 END) AS delay_rate,
  avg(freight) AS avg_freight
FROM base_mart
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
GROUP BY customer_state ORDER BY orders DESC, customer_state NULLS LAST
