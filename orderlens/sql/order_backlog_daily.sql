SELECT day, count(*) FILTER (open AND NOT shipped AND NOT approved) AS awaiting_approval,
  count(*) FILTER (open AND NOT shipped AND approved) AS awaiting_carrier,
  count(*) FILTER (open AND shipped) AS in_transit, count(*) FILTER (open AND promised) AS overdue
FROM (
  SELECT day, order_purchase_timestamp < day + INTERVAL 1 DAY AND NOT coalesce(order_delivered_customer_date < day + INTERVAL 1 DAY, false) AS open,
    coalesce(order_approved_at < day + INTERVAL 1 DAY, false) AS approved,
    coalesce(order_delivered_carrier_date < day + INTERVAL 1 DAY, false) AS shipped,
    coalesce(order_estimated_delivery_date < day + INTERVAL 1 DAY, false) AS promised
  FROM (
    SELECT * FROM orders_parsed WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
      AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)) CROSS JOIN (
    SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM (
    SELECT * FROM orders_parsed WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
      AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)))
) GROUP BY day
