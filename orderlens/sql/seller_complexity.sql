SELECT CASE WHEN sellers_count > 1 THEN 'multi_seller' ELSE 'single_seller' END AS seller_complexity,
  count(*) AS orders, avg(CASE WHEN low_review THEN 1.0 ELSE 0.0 END) AS low_review_rate,
  avg(CASE WHEN late THEN 1.0 ELSE 0.0 END) AS delay_rate, avg(delivery_days) AS avg_delivery_days
FROM reviewed_ops GROUP BY 1
