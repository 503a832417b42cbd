-- Orders, cancellations, returns, net sales and median delivery time of each supplier.
WITH ranked_orders AS (
  SELECT * EXCLUDE (source_system, comments), row_number() OVER (PARTITION BY order_id ORDER BY updated_timestamp DESC,
         upper(order_status) DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST,
         order_date DESC NULLS LAST, payment_method DESC NULLS LAST, discount_applied DESC NULLS LAST,
         shipping_region DESC NULLS LAST, supplier_id DESC NULLS LAST) AS rn
  FROM shop_orders WHERE order_id IS NOT NULL
), stg_orders AS (
  SELECT order_id, customer_id, order_date, upper(order_status) AS order_status,
         coalesce(total_amount, 0) AS total_amount, supplier_id
  FROM ranked_orders WHERE rn = 1
), fact_sales AS (
  SELECT sale_id, order_id, item_id, sale_date,
         round(CAST(quantity AS DECIMAL(12,2)) * CAST(unit_price AS DECIMAL(12,2)), 2) + coalesce(tax_amount, 0) AS net_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn FROM order_lines)
  WHERE rn = 1
), suppliers AS (
  SELECT supplier_id, array_to_string(list_transform(string_split(supplier_name, ''), lambda ch, i: case when i = 1 or string_split(supplier_name, '')[i-1] in (' ', chr(9)) then upper(ch) else lower(ch) end), '') AS supplier_name,
         CASE WHEN coalesce(rating, 0) >= 4.5 THEN 'Excellent' WHEN rating BETWEEN 3.5 AND 4.49 THEN 'Good'
              WHEN rating BETWEEN 2.5 AND 3.49 THEN 'Average' ELSE 'Poor' END AS rating_band
  FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY onboard_date DESC, rating DESC NULLS LAST,
               supplier_name DESC NULLS LAST) AS rn FROM supplier_feed)
  WHERE rn = 1
), versions AS (
  SELECT order_id, lower(trim(order_status, ' ' || chr(9))) AS status, updated_timestamp AS changed FROM shop_orders
), delivered AS (
  SELECT p.order_id, epoch_us(min(d.changed)) - epoch_us(p.changed) AS took
  FROM (SELECT order_id, min(changed) AS changed FROM versions WHERE status = 'pending' GROUP BY 1) p
  JOIN versions d ON d.order_id = p.order_id AND d.status = 'delivered' AND d.changed > p.changed GROUP BY p.order_id, p.changed
), sold AS (
  SELECT order_id, sum(net_amount) AS net FROM fact_sales GROUP BY 1
)
SELECT s.supplier_id, s.supplier_name, s.rating_band, count(o.order_id) AS order_count,
       count(*) FILTER (trim(o.order_status, ' ' || chr(9)) = 'CANCELLED') AS cancelled_orders,
       count(*) FILTER (trim(o.order_status, ' ' || chr(9)) = 'RETURNED') AS returned_orders,
       CAST(sum(sold.net) AS DECIMAL(38,2)) AS total_net, median(d.took) / 3600000000 AS median_delivery_hours
FROM suppliers s LEFT JOIN stg_orders o ON o.supplier_id = s.supplier_id
LEFT JOIN sold ON sold.order_id = o.order_id LEFT JOIN delivered d ON d.order_id = o.order_id
GROUP BY 1, 2, 3
