SELECT order_id, coalesce(payment_value, 0) AS payment_value, payment_installments, payment_rows FROM pay_agg
