SELECT segment, low_review, count(*) AS buyers, count(*) FILTER (returned) AS returned,
  count(*) FILTER (returned) / count(*)::DOUBLE AS return_rate
FROM (
  SELECT CASE WHEN f.delay_days > 0 THEN 'late' WHEN f.delivery_days > 15 THEN 'slow_on_time' ELSE 'fast_or_expected' END AS segment,
    coalesce(r.review_score <= 2, false) AS low_review,
    EXISTS (SELECT 1 FROM order_timing o JOIN buyers b USING (customer_id)
            WHERE b.customer_unique_id = f.customer_unique_id AND o.order_id <> f.order_id
              AND o.order_purchase_timestamp > f.order_delivered_customer_date
              AND o.order_purchase_timestamp <= f.order_delivered_customer_date + INTERVAL 180 DAY) AS returned
  FROM (SELECT o.*, b.customer_unique_id, max(order_purchase_timestamp) OVER () AS latest,
          row_number() OVER (PARTITION BY b.customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS place
        FROM order_timing o JOIN buyers b USING (customer_id)
        WHERE order_purchase_timestamp IS NOT NULL AND b.customer_unique_id IS NOT NULL) f
  LEFT JOIN review_agg r ON f.order_id = r.order_id
  WHERE place = 1 AND order_status = 'delivered' AND order_delivered_customer_date + INTERVAL 180 DAY <= latest
) GROUP BY ALL
