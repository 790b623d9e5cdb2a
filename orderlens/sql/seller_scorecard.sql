SELECT s.seller_id, mm.seller_state, s.orders, s.items, s.revenue, s.delay_rate, s.low_review_rate
FROM (
  SELECT seller_id, count(*) AS orders, sum(n) AS items, sum(rev) AS revenue,
    sum(dl)::DOUBLE / nullif(sum(d), 0) AS delay_rate, sum(drl)::DOUBLE / nullif(sum(dr), 0) AS low_review_rate
  FROM (
    SELECT i.seller_id, i.order_id, count(*) AS n, sum(i.price) AS rev,
      max(CASE WHEN coalesce(o.delivered, false) THEN 1 ELSE 0 END) AS d,
      max(CASE WHEN coalesce(o.delivered, false) AND coalesce(o.late, false) THEN 1 ELSE 0 END) AS dl,
      max(CASE WHEN coalesce(o.delivered, false) AND o.review_score IS NOT NULL THEN 1 ELSE 0 END) AS dr,
      max(CASE WHEN coalesce(o.delivered, false) AND o.review_score IS NOT NULL AND coalesce(o.low_review, false) THEN 1 ELSE 0 END) AS drl
    FROM order_items i LEFT JOIN ops_mart o ON i.order_id = o.order_id
    GROUP BY i.seller_id, i.order_id
  ) GROUP BY seller_id HAVING count(*) >= 100
) s LEFT JOIN merchants mm ON s.seller_id = mm.seller_id
