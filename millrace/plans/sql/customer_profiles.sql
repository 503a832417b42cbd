-- Lifetime orders, sales, favourite category, referrals and campaigns of each customer.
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
), bought AS (
  SELECT o.customer_id, i.category_name, sum(f.net_amount) AS net
  FROM fact_sales f JOIN stg_orders o USING (order_id) LEFT JOIN catalog_items i USING (item_id) GROUP BY 1, 2
)
SELECT c.customer_id,
       (SELECT min(order_date) FROM stg_orders o WHERE o.customer_id = c.customer_id) AS first_order,
       (SELECT max(order_date) FROM stg_orders o WHERE o.customer_id = c.customer_id) AS last_order,
       (SELECT count(*) FROM stg_orders o WHERE o.customer_id = c.customer_id) AS order_count,
       (SELECT CAST(sum(net) AS DECIMAL(38,2)) FROM bought b WHERE b.customer_id = c.customer_id) AS lifetime_net,
       (SELECT first(category_name ORDER BY net DESC, category_name) FROM bought b
        WHERE b.customer_id = c.customer_id AND category_name IS NOT NULL AND net IS NOT NULL) AS top_category,
       (SELECT count(DISTINCT s.customer_id) FROM shoppers s WHERE s.referred_by = c.customer_id) AS referred_customers,
       (SELECT count(DISTINCT campaign_id) FROM ad_engagements a WHERE a.customer_id = c.customer_id) AS campaigns
FROM (SELECT DISTINCT customer_id FROM shoppers) c
