SELECT * FROM orders_parsed
