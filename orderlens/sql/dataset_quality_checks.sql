SELECT table_name, check_name, CAST(failed_rows AS BIGINT) AS failed_rows FROM (
  SELECT 'shop_orders' AS table_name, 'duplicate_key' AS check_name,
    (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS failed_rows
  UNION ALL
  SELECT 'shop_orders', 'orphan_customer',
    (SELECT count(*) FROM shop_orders o WHERE o.customer_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = o.customer_id))
  UNION ALL
  SELECT 'shop_orders', 'malformed_timestamp', (SELECT count(*) FROM (
  SELECT
    (coalesce(t1, '') NOT IN ('', 'NA') AND NOT coalesce(regexp_full_match(t1, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(t1 AS TIMESTAMP) IS NOT NULL, false))
    OR (coalesce(t2, '') NOT IN ('', 'NA') AND NOT coalesce(regexp_full_match(t2, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(t2 AS TIMESTAMP) IS NOT NULL, false))
    OR (coalesce(t3, '') NOT IN ('', 'NA') AND NOT coalesce(regexp_full_match(t3, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(t3 AS TIMESTAMP) IS NOT NULL, false))
    OR (coalesce(t4, '') NOT IN ('', 'NA') AND NOT coalesce(regexp_full_match(t4, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(t4 AS TIMESTAMP) IS NOT NULL, false))
    OR (coalesce(t5, '') NOT IN ('', 'NA') AND NOT coalesce(regexp_full_match(t5, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(t5 AS TIMESTAMP) IS NOT NULL, false))
    AS bad
  FROM o_trim
  ) WHERE bad)
  UNION ALL
  SELECT 'order_items', 'duplicate_key',
    (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items))
  UNION ALL
  SELECT 'order_items', 'orphan_order',
    (SELECT count(*) FROM order_items i WHERE i.order_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id))
  UNION ALL
  SELECT 'order_items', 'orphan_product',
    (SELECT count(*) FROM order_items i WHERE i.product_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
  UNION ALL
  SELECT 'order_items', 'orphan_seller',
    (SELECT count(*) FROM order_items i WHERE i.seller_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM merchants m WHERE m.seller_id = i.seller_id))
  UNION ALL
  SELECT 'order_payments', 'repeated_row',
    (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments))
  UNION ALL
  SELECT 'order_payments', 'orphan_order',
    (SELECT count(*) FROM order_payments p WHERE p.order_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id))
  UNION ALL
  SELECT 'order_reviews', 'repeated_row',
    (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews))
  UNION ALL
  SELECT 'order_reviews', 'orphan_order',
    (SELECT count(*) FROM order_reviews r WHERE r.order_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id))
  UNION ALL
  SELECT 'products', 'untranslated_category',
    (SELECT count(*) FROM products p WHERE p.product_category_name IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM category_names c WHERE c.product_category_name = p.product_category_name))
)
