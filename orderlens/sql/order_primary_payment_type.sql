SELECT order_id, primary_payment_type FROM pay_primary
