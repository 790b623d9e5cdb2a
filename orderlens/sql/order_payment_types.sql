SELECT order_id, array_to_string(type_list, '|') AS payment_types FROM pay_agg
