SELECT order_id, delivery_days, delay_days, promised_days, coalesce(delay_days > 0, false) AS late FROM order_timing
