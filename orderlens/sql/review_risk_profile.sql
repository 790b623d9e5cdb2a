SELECT CASE WHEN review_score <= 2 THEN 1 ELSE 0 END AS low_review, count(*) AS orders,
  avg(date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400.0) AS avg_delivery_days,
  avg(date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400.0) AS avg_delay_days,
  avg(items_count) AS avg_items_count, avg(sellers_count) AS avg_sellers_count,
  avg(revenue) AS avg_revenue, avg(freight) AS avg_freight, avg(payment_installments) AS avg_installments
FROM base_mart WHERE order_status = 'delivered' AND review_score IS NOT NULL
GROUP BY 1 ORDER BY 1
