, timed_routes AS (
  SELECT *, row_number() OVER (ORDER BY order_purchase_timestamp DESC, order_id DESC) <= ceil(count(*) OVER () / 5) AS is_test
  FROM ops_mart WHERE delivered AND delivery_days IS NOT NULL AND promised_days IS NOT NULL
)
SELECT past.customer_state, past.seller_state, past_orders, count(*) AS test_orders, new_promise_days,
  avg(promised_days) AS current_promise_days, avg((NOT late)::INT) AS current_kept,
  avg((delivery_days <= new_promise_days)::INT) AS new_kept
FROM timed_routes JOIN (
  SELECT customer_state, seller_state, count(*) AS past_orders,
    ceil(list_sort(list(delivery_days))[ceil(count(*) * 95 / 100)::INT])::INT AS new_promise_days
  FROM timed_routes WHERE NOT is_test GROUP BY ALL HAVING count(*) >= 100
) AS past ON timed_routes.customer_state IS NOT DISTINCT FROM past.customer_state
  AND timed_routes.seller_state IS NOT DISTINCT FROM past.seller_state
WHERE is_test GROUP BY ALL
