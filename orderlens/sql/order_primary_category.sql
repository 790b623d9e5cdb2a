SELECT order_id, primary_category FROM cat_primary
