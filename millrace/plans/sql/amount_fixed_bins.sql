-- Fixed right-closed amount bins.
WITH ranked_orders AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_timestamp DESC,
         upper(order_status) DESC NULLS LAST, total_amount DESC NULLS LAST,
         customer_id DESC NULLS LAST, order_date DESC NULLS LAST, payment_method DESC NULLS LAST, total_amount DESC NULLS LAST, discount_applied DESC NULLS LAST, shipping_region DESC NULLS LAST, supplier_id DESC NULLS LAST, updated_timestamp DESC NULLS LAST, source_system DESC NULLS LAST, comments DESC NULLS LAST) AS rn
  FROM shop_orders WHERE order_id IS NOT NULL
), stg_orders AS (
  SELECT order_id, customer_id, order_date, upper(order_status) AS order_status,
         array_to_string(list_transform(string_split(payment_method, ''), lambda ch, i: case when i = 1 or string_split(payment_method, '')[i-1] in (' ', chr(9)) then upper(ch) else lower(ch) end), '') AS payment_method,
         CAST(coalesce(total_amount, 0) AS DECIMAL(10,2)) AS total_amount, discount_applied,
         array_to_string(list_transform(string_split(shipping_region, ''), lambda ch, i: case when i = 1 or string_split(shipping_region, '')[i-1] in (' ', chr(9)) then upper(ch) else lower(ch) end), '') AS shipping_region, supplier_id, updated_timestamp
  FROM ranked_orders WHERE rn = 1
)
SELECT order_id, total_amount,
  CASE WHEN total_amount > 0 AND total_amount <= 50 THEN '(0, 50]'
       WHEN total_amount > 50 AND total_amount <= 100 THEN '(50, 100]'
       WHEN total_amount > 100 AND total_amount <= 500 THEN '(100, 500]'
       WHEN total_amount > 500 AND total_amount <= 1000 THEN '(500, 1000]'
       WHEN total_amount > 1000 AND total_amount <= 5000 THEN '(1000, 5000]' END AS amount_bin
FROM stg_orders
