SELECT i.product_category_name_english, strftime(m.order_purchase_timestamp, '%Y-%m') AS purchase_month,
  count(DISTINCT i.order_id) AS orders, count(*) AS items, sum(i.price) AS revenue,
  avg(m.is_delayed) AS delay_rate
FROM items_enriched i JOIN review_mart m ON i.order_id = m.order_id
WHERE i.product_category_name_english IS NOT NULL AND m.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
