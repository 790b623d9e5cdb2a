SELECT weight_band, route_type, count(*) AS items, avg(product_weight_g) AS avg_weight_g,
  avg(freight_value) AS avg_freight, sum(freight_value) / nullif(sum(price), 0) AS freight_share,
  avg(delivery_days) AS avg_delivery_days
FROM (
  SELECT i.price, i.freight_value, p.product_weight_g, m.delivery_days,
    CASE WHEN p.product_weight_g IS NULL THEN 'unknown'
         WHEN p.product_weight_g >= 10000 THEN '10kg_and_over'
         WHEN p.product_weight_g >= 5000 THEN '5kg_to_10kg'
         WHEN p.product_weight_g >= 2000 THEN '2kg_to_5kg'
         WHEN p.product_weight_g >= 500 THEN '500g_to_2kg'
         ELSE 'under_500g' END AS weight_band,
    CASE WHEN coalesce(m.customer_state = s.seller_state, false) THEN 'same_state' ELSE 'cross_state' END AS route_type
  FROM order_items i
  LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN merchants s ON i.seller_id = s.seller_id
  LEFT JOIN review_mart m ON i.order_id = m.order_id
)
GROUP BY weight_band, route_type
