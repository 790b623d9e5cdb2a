SELECT cause, count(DISTINCT order_id) FILTER (applies) AS orders, coalesce(sum(amount) FILTER (applies), 0) / 100.0 AS amount
FROM (
  SELECT order_id, unnest([
    {'cause': 'repeated_payment', 'applies': stored_rows > kept_rows, 'amount': stored_cents - kept_cents},
    {'cause': 'payment_without_items', 'applies': sold_cents IS NULL, 'amount': kept_cents},
    {'cause': 'items_without_payment', 'applies': kept_cents IS NULL, 'amount': -sold_cents},
    {'cause': 'paid_more', 'applies': kept_cents > sold_cents, 'amount': kept_cents - sold_cents},
    {'cause': 'paid_less', 'applies': kept_cents < sold_cents, 'amount': kept_cents - sold_cents}], recursive := true)
  FROM (SELECT order_id, count(*) AS stored_rows, sum(coalesce(round(payment_value * 100), 0)) AS stored_cents
        FROM order_payments GROUP BY order_id)
  FULL JOIN (SELECT order_id, count(*) AS kept_rows, sum(coalesce(round(payment_value * 100), 0)) AS kept_cents
        FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id) USING (order_id)
  FULL JOIN (SELECT order_id, sum(coalesce(round(price * 100), 0) + coalesce(round(freight_value * 100), 0)) AS sold_cents
        FROM order_items GROUP BY order_id) USING (order_id)
) GROUP BY cause
