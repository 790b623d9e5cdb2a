SELECT order_id, seller_state FROM state_modal
