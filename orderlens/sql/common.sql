-- Shared building blocks of the reference queries (DuckDB dialect). Each query file is a
-- SELECT that may use these common table expressions; orderlens.sql.reference_sql joins them.
o_trim AS (
  SELECT order_id, customer_id, order_status,
    regexp_replace(order_purchase_timestamp, '^\s+|\s+$', '', 'g') AS t1,
    regexp_replace(order_approved_at, '^\s+|\s+$', '', 'g') AS t2,
    regexp_replace(order_delivered_carrier_date, '^\s+|\s+$', '', 'g') AS t3,
    regexp_replace(order_delivered_customer_date, '^\s+|\s+$', '', 'g') AS t4,
    regexp_replace(order_estimated_delivery_date, '^\s+|\s+$', '', 'g') AS t5
  FROM shop_orders
),
orders_parsed AS (
  SELECT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(t1, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(t1 AS TIMESTAMP) END AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(t2, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(t2 AS TIMESTAMP) END AS order_approved_at,
    CASE WHEN regexp_full_match(t3, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(t3 AS TIMESTAMP) END AS order_delivered_carrier_date,
    CASE WHEN regexp_full_match(t4, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(t4 AS TIMESTAMP) END AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(t5, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(t5 AS TIMESTAMP) END AS order_estimated_delivery_date
  FROM o_trim
),
order_timing AS (
  SELECT *,
    date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400.0 AS delivery_days,
    date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400.0 AS delay_days,
    date_diff('second', order_purchase_timestamp, order_estimated_delivery_date) / 86400.0 AS promised_days
  FROM orders_parsed
),
item_agg AS (
  SELECT order_id, count(order_item_id) AS items_count, count(*) AS item_rows,
    count(DISTINCT product_id) AS unique_products, count(DISTINCT seller_id) AS sellers_count,
    sum(price) AS revenue, sum(freight_value) AS freight
  FROM order_items GROUP BY order_id
),
pay_agg AS (
  SELECT order_id, sum(payment_value) AS payment_value,
    max(payment_installments) AS payment_installments, count(*) AS payment_rows,
    CASE WHEN count(payment_type) = 0 THEN NULL
         ELSE list_sort(list_distinct(list(payment_type))) END AS type_list
  FROM order_payments GROUP BY order_id
),
pay_primary AS (
  SELECT order_id, coalesce(max(CASE WHEN rn = 1 THEN payment_type END), 'unknown') AS primary_payment_type
  FROM (
    SELECT order_id, payment_type,
      row_number() OVER (PARTITION BY order_id
                         ORDER BY (payment_type IS NULL), n DESC, first_seq, payment_type) AS rn
    FROM (SELECT order_id, payment_type, count(*) AS n, min(payment_sequential) AS first_seq
          FROM order_payments GROUP BY order_id, payment_type)
  ) GROUP BY order_id
),
review_agg AS (
  SELECT order_id, avg(review_score) AS review_score, count(review_id) AS review_count,
    count(*) AS review_rows,
    CASE WHEN avg(review_score) <= 2 THEN 1 ELSE 0 END AS low_review_flag,
    bool_or(review_comment_message IS NOT NULL) AS has_review_comment
  FROM order_reviews GROUP BY order_id
),
products_translated AS (
  SELECT p.product_id, p.product_category_name, c.product_category_name_english,
    coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category
  FROM products p
  LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
),
items_enriched AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
    coalesce(t.category, 'unknown') AS category, t.product_category_name_english,
    m.seller_state
  FROM order_items i
  LEFT JOIN products_translated t ON i.product_id = t.product_id
  LEFT JOIN merchants m ON i.seller_id = m.seller_id
),
cat_primary AS (
  SELECT order_id, category AS primary_category FROM (
    SELECT order_id, category,
      row_number() OVER (PARTITION BY order_id ORDER BY n DESC, first_item, category) AS rn
    FROM (SELECT order_id, category, count(*) AS n, min(order_item_id) AS first_item
          FROM items_enriched GROUP BY order_id, category)
  ) WHERE rn = 1
),
state_modal AS (
  SELECT order_id, coalesce(max(CASE WHEN rn = 1 THEN seller_state END), 'unknown') AS seller_state
  FROM (
    SELECT order_id, seller_state,
      row_number() OVER (PARTITION BY order_id ORDER BY (seller_state IS NULL), n DESC, seller_state) AS rn
    FROM (SELECT order_id, seller_state, count(*) AS n FROM items_enriched GROUP BY order_id, seller_state)
  ) GROUP BY order_id
),
first_item AS (
  SELECT f.order_id, f.product_category_name_english, f.seller_id, m.seller_state
  FROM (
    SELECT order_id,
      arg_min(product_category_name_english, order_item_id) FILTER (WHERE product_category_name_english IS NOT NULL) AS product_category_name_english,
      arg_min(seller_id, order_item_id) FILTER (WHERE seller_id IS NOT NULL) AS seller_id
    FROM items_enriched GROUP BY order_id
  ) f LEFT JOIN merchants m ON f.seller_id = m.seller_id
),
base_mart AS (
  SELECT o.order_id, o.customer_id, b.customer_unique_id, b.customer_state, o.order_status,
    o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
    i.item_rows AS items_count, i.unique_products, i.sellers_count, i.revenue, i.freight,
    p.payment_value, p.payment_installments, r.review_score, r.review_rows AS review_count
  FROM orders_parsed o
  LEFT JOIN buyers b ON o.customer_id = b.customer_id
  LEFT JOIN item_agg i ON o.order_id = i.order_id
  LEFT JOIN pay_agg p ON o.order_id = p.order_id
  LEFT JOIN review_agg r ON o.order_id = r.order_id
),
ops_mart AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
    o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
    b.customer_state,
    CASE WHEN i.order_id IS NOT NULL THEN coalesce(i.revenue, 0) END AS price,
    CASE WHEN i.order_id IS NOT NULL THEN coalesce(i.freight, 0) END AS freight,
    i.items_count, i.sellers_count, c.primary_category, s.seller_state,
    CASE WHEN p.order_id IS NOT NULL THEN coalesce(p.payment_value, 0) END AS payment_value,
    p.payment_installments AS installments, pp.primary_payment_type,
    r.review_score, r.review_count,
    o.delivery_days, o.delay_days, o.promised_days,
    coalesce(o.delay_days > 0, false) AS late,
    coalesce(r.review_score <= 2, false) AS low_review,
    coalesce(b.customer_state <> s.seller_state, true) AS cross_state,
    coalesce(i.revenue, 0) + coalesce(i.freight, 0) AS gmv,
    coalesce(o.order_status = 'delivered', false) AS delivered
  FROM order_timing o
  LEFT JOIN buyers b ON o.customer_id = b.customer_id
  LEFT JOIN item_agg i ON o.order_id = i.order_id
  LEFT JOIN cat_primary c ON o.order_id = c.order_id
  LEFT JOIN state_modal s ON o.order_id = s.order_id
  LEFT JOIN pay_agg p ON o.order_id = p.order_id
  LEFT JOIN pay_primary pp ON o.order_id = pp.order_id
  LEFT JOIN review_agg r ON o.order_id = r.order_id
),
review_mart AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
    o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
    b.customer_unique_id, b.customer_zip_code_prefix, b.customer_city, b.customer_state,
    i.items_count, i.unique_products, i.sellers_count,
    CASE WHEN i.order_id IS NOT NULL THEN coalesce(i.revenue, 0) END AS revenue,
    CASE WHEN i.order_id IS NOT NULL THEN coalesce(i.freight, 0) END AS freight,
    CASE WHEN p.order_id IS NOT NULL THEN coalesce(p.payment_value, 0) END AS payment_value,
    p.payment_installments, array_to_string(p.type_list, '|') AS payment_types,
    r.review_score, r.review_count, r.has_review_comment,
    o.delivery_days, o.delay_days,
    CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
         WHEN coalesce(o.delay_days > 0, false) THEN 1 ELSE 0 END AS is_delayed,
    CASE WHEN r.review_score IS NULL THEN NULL WHEN r.review_score <= 2 THEN 1 ELSE 0 END AS low_review
  FROM order_timing o
  LEFT JOIN buyers b ON o.customer_id = b.customer_id
  LEFT JOIN item_agg i ON o.order_id = i.order_id
  LEFT JOIN pay_agg p ON o.order_id = p.order_id
  LEFT JOIN review_agg r ON o.order_id = r.order_id
),
reviewed_ops AS (
  SELECT * FROM ops_mart WHERE delivered AND review_score IS NOT NULL
)
