SELECT 'shop_orders' AS table_name, count(*) AS rows FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
UNION ALL SELECT 'buyers', count(*) FROM buyers
UNION ALL SELECT 'merchants', count(*) FROM merchants
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'category_names', count(*) FROM category_names
