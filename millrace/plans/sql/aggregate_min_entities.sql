-- Regional totals released for at least 25 distinct customers.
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
),
g AS (SELECT shipping_region, count(DISTINCT customer_id) AS n FROM stg_orders GROUP BY 1),
t AS (SELECT o.*, g.n < 25 AS small FROM stg_orders o JOIN g ON o.shipping_region IS NOT DISTINCT FROM g.shipping_region)
SELECT shipping_region, false AS is_remainder, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount
FROM t WHERE NOT small GROUP BY 1
UNION ALL
SELECT NULL, true, count(*), count(DISTINCT customer_id), CAST(sum(total_amount) AS DECIMAL(38,2))
FROM t WHERE small HAVING count(DISTINCT customer_id) >= 25
