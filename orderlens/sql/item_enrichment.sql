SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, category, product_category_name_english, seller_state FROM items_enriched
