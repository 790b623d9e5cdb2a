SELECT coalesce(m.customer_state = i.seller_state, false) AS same_state, count(*) AS items,
  avg(m.delivery_days) AS avg_delivery_days, avg(m.is_delayed) AS delay_rate,
  avg(i.freight_value) AS avg_freight, sum(i.price) AS revenue, 100 * avg(m.is_delayed) AS delay_rate_pct
FROM items_enriched i LEFT JOIN review_mart m ON i.order_id = m.order_id
GROUP BY 1
