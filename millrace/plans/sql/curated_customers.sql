-- Curated customers: latest active shopper versions with their order spend,
-- names upper-cased, spend above 1000 tiered Premium.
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
cust AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_timestamp DESC, customer_name DESC NULLS LAST,
  customer_type DESC NULLS LAST, region DESC NULLS LAST, signup_date DESC NULLS LAST, is_active DESC NULLS LAST,
  loyalty_score DESC NULLS LAST, email DESC NULLS LAST, phone_number DESC NULLS LAST, referred_by DESC NULLS LAST) AS rn FROM shoppers),
spend AS (SELECT customer_id, sum(total_amount) AS spend FROM stg_orders GROUP BY customer_id)
SELECT c.customer_id AS id, upper(c.customer_name) AS name,
       CAST(coalesce(s.spend, 0) AS DOUBLE) AS spend,
       CASE WHEN CAST(coalesce(s.spend, 0) AS DOUBLE) > 1000 THEN 'Premium' ELSE 'Regular' END AS tier
FROM cust c LEFT JOIN spend s ON c.customer_id = s.customer_id
WHERE c.rn = 1 AND c.is_active
