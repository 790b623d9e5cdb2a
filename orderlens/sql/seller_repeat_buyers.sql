SELECT s.seller_id, m.seller_state, s.orders, coalesce(b.buyers, 0) AS buyers,
  coalesce(b.repeat_buyers, 0) AS repeat_buyers,
  b.repeat_buyers::DOUBLE / nullif(b.buyers, 0) AS repeat_buyer_share, s.low_review_rate
FROM (
  SELECT seller_id, count(*) AS orders,
    sum(low_review)::DOUBLE / nullif(count(low_review), 0) AS low_review_rate
  FROM (SELECT DISTINCT i.seller_id, i.order_id, r.low_review
        FROM order_items i JOIN review_mart r ON i.order_id = r.order_id)
  GROUP BY seller_id
) s
LEFT JOIN (
  SELECT seller_id, count(*) AS buyers, count(*) FILTER (WHERE k >= 2) AS repeat_buyers
  FROM (SELECT i.seller_id, r.customer_unique_id, count(DISTINCT i.order_id) AS k
        FROM order_items i JOIN review_mart r ON i.order_id = r.order_id
        WHERE r.customer_unique_id IS NOT NULL
        GROUP BY i.seller_id, r.customer_unique_id)
  GROUP BY seller_id
) b ON s.seller_id = b.seller_id
LEFT JOIN merchants m ON s.seller_id = m.seller_id
ORDER BY s.orders DESC, s.seller_id
