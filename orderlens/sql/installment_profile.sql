SELECT payment_type, payment_installments, count(*) AS transactions, count(DISTINCT order_id) AS orders,
  sum(payment_value) AS value, sum(payment_value) / count(*) AS avg_value
FROM order_payments GROUP BY payment_type, payment_installments
