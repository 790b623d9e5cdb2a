SELECT seller_state, count(*) AS orders,
  avg(date_diff('second', order_purchase_timestamp, order_approved_at) / 86400.0) AS avg_approval_days,
  avg(date_diff('second', order_approved_at, order_delivered_carrier_date) / 86400.0) AS avg_handling_days,
  avg(date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) / 86400.0) AS avg_transit_days,
  avg(delivery_days) AS avg_delivery_days,
  avg(CASE WHEN late THEN 1.0 ELSE 0.0 END) AS late_rate
FROM ops_mart
WHERE delivered AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
  AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
GROUP BY seller_state ORDER BY orders DESC, seller_state NULLS LAST
