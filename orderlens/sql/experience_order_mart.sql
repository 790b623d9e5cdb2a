SELECT o.order_id, o.customer_id, b.customer_state, b.customer_city, o.order_status,
  CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
  CAST(o.order_delivered_customer_date AS DATE) AS delivered_date,
  CAST(o.order_estimated_delivery_date AS DATE) AS estimated_delivery_date,
  o.delivery_days, o.delay_days,
  CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
       WHEN o.delay_days > 0 THEN 1 ELSE 0 END AS delayed_flag,
  i.item_rows AS items_count, i.unique_products AS products_count, i.sellers_count,
  i.revenue AS product_value, i.freight AS freight_value, p.payment_value,
  p.payment_rows AS payment_installments_count, p.payment_installments AS max_installments,
  array_to_string(p.type_list, ',') AS payment_types, r.review_score, r.low_review_flag,
  CASE WHEN o.delay_days > 0 THEN 'late' WHEN o.delivery_days > 15 THEN 'slow_on_time'
       ELSE 'fast_or_expected' END AS delivery_experience_segment
FROM order_timing o
LEFT JOIN buyers b ON o.customer_id = b.customer_id
LEFT JOIN item_agg i ON o.order_id = i.order_id
LEFT JOIN pay_agg p ON o.order_id = p.order_id
LEFT JOIN review_agg r ON o.order_id = r.order_id
