SELECT customer_state, count(*) AS orders, avg(promised_days) AS avg_promised_days,
  avg(delivery_days) AS avg_delivery_days, avg(-delay_days) AS avg_slack_days,
  avg(CASE WHEN delay_days > 0 THEN 1.0 ELSE 0.0 END) AS late_rate,
  avg(CASE WHEN delay_days <= -7 THEN 1.0 ELSE 0.0 END) AS early_share
FROM ops_mart
WHERE delivered AND delivery_days IS NOT NULL AND promised_days IS NOT NULL
GROUP BY customer_state ORDER BY orders DESC, customer_state NULLS LAST
