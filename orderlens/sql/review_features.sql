SELECT * FROM (
  SELECT m.order_id, m.delivery_days, m.delay_days, m.items_count, m.sellers_count, m.revenue,
    m.freight, CASE WHEN m.revenue <> 0 THEN m.freight / m.revenue END AS freight_ratio,
    m.payment_installments, m.customer_state, f.seller_state,
    coalesce(m.customer_state = f.seller_state, false) AS same_state,
    f.product_category_name_english, m.low_review AS label
  FROM review_mart m LEFT JOIN first_item f ON m.order_id = f.order_id
  WHERE m.order_status = 'delivered' AND m.review_score IS NOT NULL
) WHERE delivery_days IS NOT NULL AND delay_days IS NOT NULL AND items_count IS NOT NULL
  AND sellers_count IS NOT NULL AND revenue IS NOT NULL AND freight IS NOT NULL
  AND freight_ratio IS NOT NULL AND payment_installments IS NOT NULL AND customer_state IS NOT NULL
  AND seller_state IS NOT NULL AND product_category_name_english IS NOT NULL AND label IS NOT NULL
