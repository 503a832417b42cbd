-- Every staged order with its sale lines nested inside.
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
), ranked_lines AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn FROM order_lines
), fact_sales AS (
  SELECT sale_id, order_id, item_id, CAST(quantity AS DECIMAL(12,2)) AS quantity,
         CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
         CAST(round(CAST(quantity AS DECIMAL(12,2)) * CAST(unit_price AS DECIMAL(12,2)), 2) AS DECIMAL(18,2)) AS gross_amount,
         CAST(coalesce(tax_amount, 0) AS DECIMAL(12,2)) AS tax_amount,
         CAST(round(CAST(quantity AS DECIMAL(12,2)) * CAST(unit_price AS DECIMAL(12,2)), 2) + coalesce(tax_amount, 0) AS DECIMAL(18,2)) AS net_amount,
         sale_date, channel, promo_code
  FROM ranked_lines WHERE rn = 1
), sales AS (
  SELECT order_id, list({'sale_id': sale_id, 'item_id': item_id, 'quantity': quantity, 'net_amount': net_amount} ORDER BY sale_id) AS lines
  FROM fact_sales GROUP BY order_id
)
SELECT order_id, customer_id, order_date, order_status, total_amount, coalesce(lines, []) AS lines
FROM stg_orders LEFT JOIN sales USING (order_id)
