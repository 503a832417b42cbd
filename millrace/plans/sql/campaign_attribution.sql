-- Orders credited to the campaign their customer engaged with last, by month.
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
), credited AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.total_amount,
         arg_max(a.campaign_id, (a.engaged_on, a.engagement_id)) AS campaign_id
  FROM stg_orders o JOIN ad_engagements a ON a.customer_id = o.customer_id AND a.engaged_on <= o.order_date
  GROUP BY ALL
)
SELECT campaign_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(DISTINCT customer_id) AS buyers,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS order_value
FROM credited GROUP BY 1, 2 HAVING count(DISTINCT customer_id) >= 10
