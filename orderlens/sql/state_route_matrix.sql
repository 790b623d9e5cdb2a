SELECT customer_state, seller_state, count(*) AS orders, avg(delivery_days) AS avg_delivery_days,
  avg(freight) AS avg_freight, avg(CASE WHEN late THEN 1.0 ELSE 0.0 END) AS delay_rate,
  avg(CASE WHEN review_score IS NOT NULL THEN (CASE WHEN low_review THEN 1.0 ELSE 0.0 END) END) AS low_review_rate
FROM ops_mart WHERE delivered GROUP BY customer_state, seller_state
