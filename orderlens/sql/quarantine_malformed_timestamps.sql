SELECT order_id, concat_ws(',', b1, b2, b3, b4, b5) AS bad_columns,
  (b1 IS NOT NULL)::INT + (b2 IS NOT NULL)::INT + (b3 IS NOT NULL)::INT + (b4 IS NOT NULL)::INT + (b5 IS NOT NULL)::INT AS bad_count
FROM (
  SELECT t.order_id,
    CASE WHEN coalesce(t.t1, '') NOT IN ('', 'NA') AND p.order_purchase_timestamp IS NULL THEN 'order_purchase_timestamp' END AS b1,
    CASE WHEN coalesce(t.t2, '') NOT IN ('', 'NA') AND p.order_approved_at IS NULL THEN 'order_approved_at' END AS b2,
    CASE WHEN coalesce(t.t3, '') NOT IN ('', 'NA') AND p.order_delivered_carrier_date IS NULL THEN 'order_delivered_carrier_date' END AS b3,
    CASE WHEN coalesce(t.t4, '') NOT IN ('', 'NA') AND p.order_delivered_customer_date IS NULL THEN 'order_delivered_customer_date' END AS b4,
    CASE WHEN coalesce(t.t5, '') NOT IN ('', 'NA') AND p.order_estimated_delivery_date IS NULL THEN 'order_estimated_delivery_date' END AS b5
  FROM o_trim t JOIN orders_parsed p ON t.order_id = p.order_id
)
WHERE b1 IS NOT NULL OR b2 IS NOT NULL OR b3 IS NOT NULL OR b4 IS NOT NULL OR b5 IS NOT NULL
