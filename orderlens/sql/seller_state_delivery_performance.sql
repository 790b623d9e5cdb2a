SELECT s.seller_state, count(*) AS orders, sum(s.n) AS items,
  avg(o.delivery_days) AS avg_delivery_days,
  avg(CASE WHEN o.late THEN 1.0 ELSE 0.0 END) AS delay_rate,
  sum(s.freight) / sum(s.n) AS avg_item_freight,
  count(o.review_score) AS reviewed_orders,
  avg(CASE WHEN o.review_score IS NOT NULL THEN (CASE WHEN o.low_review THEN 1.0 ELSE 0.0 END) END) AS low_review_rate
FROM (SELECT seller_state, order_id, count(*) AS n, sum(freight_value) AS freight
      FROM items_enriched GROUP BY seller_state, order_id) s
JOIN ops_mart o ON s.order_id = o.order_id
WHERE o.delivered AND o.delivery_days IS NOT NULL
GROUP BY s.seller_state ORDER BY orders DESC, s.seller_state NULLS LAST
