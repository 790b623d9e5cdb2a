SELECT order_id, product_category_name_english, seller_id, seller_state FROM first_item
