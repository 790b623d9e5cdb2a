SELECT seller_id, count(*) AS items, count(*) FILTER (WHERE past_s > 0) AS breaches,
  avg(CASE WHEN past_s > 0 THEN 1.0 ELSE 0.0 END) AS breach_rate,
  avg(CASE WHEN past_s > 0 THEN past_s END) / 3600.0 AS avg_breach_hours
FROM (
  SELECT i.seller_id,
    date_diff('second',
      CASE WHEN regexp_full_match(regexp_replace(i.shipping_limit_date, '^\s+|\s+$', '', 'g'),
                                  '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_cast(regexp_replace(i.shipping_limit_date, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END,
      o.order_delivered_carrier_date) AS past_s
  FROM order_items i JOIN ops_mart o ON i.order_id = o.order_id
)
WHERE past_s IS NOT NULL
GROUP BY seller_id ORDER BY breaches DESC, seller_id
