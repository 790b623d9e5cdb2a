SELECT i.product_category_name_english, count(DISTINCT i.order_id) AS orders, count(*) AS items,
  sum(i.price) AS revenue, sum(i.freight_value) AS freight, avg(m.review_score) AS avg_review,
  avg(CASE WHEN m.review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_review_rate,
  avg(m.is_delayed) AS delay_rate
FROM items_enriched i LEFT JOIN review_mart m ON i.order_id = m.order_id
WHERE i.product_category_name_english IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC NULLS LAST, 1 LIMIT 10
