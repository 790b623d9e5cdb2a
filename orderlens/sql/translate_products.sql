SELECT product_id, product_category_name, product_category_name_english, category FROM products_translated
