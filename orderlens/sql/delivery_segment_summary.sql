SELECT CASE WHEN delay_days > 0 THEN 'late' WHEN delivery_days > 15 THEN 'slow_on_time'
            ELSE 'fast_or_expected' END AS delivery_experience_segment,
  count(*) AS orders, count(r.review_score) AS reviewed_orders, avg(r.review_score) AS avg_review_score,
  avg(r.low_review_flag) AS low_review_rate, avg(delivery_days) AS avg_delivery_days
FROM order_timing o LEFT JOIN review_agg r ON o.order_id = r.order_id
GROUP BY 1
