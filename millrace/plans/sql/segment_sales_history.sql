-- Sales by month, tier and region of the customer version valid when the day of the sale began.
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
), history AS (
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, updated_timestamp
             ORDER BY email DESC NULLS LAST, customer_name DESC NULLS LAST,
             customer_name DESC NULLS LAST, customer_type DESC NULLS LAST, region DESC NULLS LAST, signup_date DESC NULLS LAST, is_active DESC NULLS LAST, loyalty_score DESC NULLS LAST, email DESC NULLS LAST, phone_number DESC NULLS LAST, referred_by DESC NULLS LAST) AS rn FROM (SELECT DISTINCT * FROM shoppers)) WHERE rn = 1)
SELECT customer_id, customer_name, region, email, loyalty_score, updated_timestamp AS valid_from,
       lead(updated_timestamp) OVER (PARTITION BY customer_id ORDER BY updated_timestamp) AS valid_to
FROM v
)
SELECT CAST(date_trunc('month', s.sale_date) AS DATE) AS sale_month,
       CASE WHEN h.customer_id IS NULL THEN NULL WHEN coalesce(h.loyalty_score, 0) >= 80 THEN 'Platinum'
            WHEN h.loyalty_score BETWEEN 50 AND 79 THEN 'Gold' WHEN h.loyalty_score BETWEEN 30 AND 49 THEN 'Silver' ELSE 'Bronze' END AS loyalty_tier,
       lower(regexp_replace(h.region, '^\s+|\s+$', '', 'g')) AS region, count(*) AS sales_count, sum(s.net_amount) AS total_net
FROM fact_sales s LEFT JOIN stg_orders o ON o.order_id = s.order_id
LEFT JOIN history h ON h.customer_id = o.customer_id AND h.valid_from <= s.sale_date AND (h.valid_to IS NULL OR h.valid_to > s.sale_date)
GROUP BY 1, 2, 3
