SELECT l.primary_category, count(*) AS late_orders, count(o.n) AS compared_orders,
  count(*) FILTER (o.n IS NOT NULL AND l.low_review) AS low_reviews,
  coalesce(sum(o.low_share), 0) AS expected_low_reviews,
  count(*) FILTER (o.n IS NOT NULL AND l.low_review) - coalesce(sum(o.low_share), 0) AS avoidable_low_reviews
FROM (SELECT * FROM reviewed_ops WHERE late AND delay_days IS NOT NULL) l
LEFT JOIN (
  SELECT primary_category, customer_state, seller_state, count(*) AS n, avg(CASE WHEN low_review THEN 1.0 ELSE 0.0 END) AS low_share
  FROM reviewed_ops WHERE NOT late AND delay_days IS NOT NULL GROUP BY ALL
) o ON l.primary_category IS NOT DISTINCT FROM o.primary_category
  AND l.customer_state IS NOT DISTINCT FROM o.customer_state AND l.seller_state IS NOT DISTINCT FROM o.seller_state
GROUP BY l.primary_category
