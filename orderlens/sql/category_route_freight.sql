SELECT product_category_name_english, route_type, count(*) AS orders, sum(n) AS items,
  sum(price) AS revenue, sum(freight) AS freight, sum(freight) / nullif(sum(price), 0) AS freight_share,
  avg(score) AS avg_review,
  avg(CASE WHEN score IS NOT NULL THEN (CASE WHEN score <= 2 THEN 1.0 ELSE 0.0 END) END) AS low_review_rate
FROM (
  SELECT i.product_category_name_english,
    CASE WHEN coalesce(m.customer_state = i.seller_state, false) THEN 'same_state' ELSE 'cross_state' END AS route_type,
    i.order_id, count(*) AS n, sum(i.price) AS price, sum(i.freight_value) AS freight,
    max(m.review_score) AS score
  FROM items_enriched i LEFT JOIN review_mart m ON i.order_id = m.order_id
  WHERE i.product_category_name_english IS NOT NULL
  GROUP BY 1, 2, 3
)
GROUP BY product_category_name_english, route_type
ORDER BY product_category_name_english, route_type
