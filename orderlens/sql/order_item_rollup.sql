SELECT order_id, items_count, unique_products, sellers_count, coalesce(revenue, 0) AS revenue, coalesce(freight, 0) AS freight FROM item_agg
