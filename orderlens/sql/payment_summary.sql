SELECT payment_type, count(*) AS transactions, sum(payment_value) AS value,
  avg(payment_installments) AS avg_installments
FROM order_payments GROUP BY payment_type ORDER BY value DESC NULLS LAST, payment_type NULLS LAST
