-- Active, new, returned and lost customers of each calendar month.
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
), active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM stg_orders WHERE customer_id IS NOT NULL
), calendar AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS order_month FROM active
), now AS (
  SELECT c.order_month, count(a.customer_id) AS active_customers,
         count(a.customer_id) FILTER (NOT EXISTS (SELECT 1 FROM active p WHERE p.customer_id = a.customer_id AND p.month < a.month)) AS new_customers,
         count(a.customer_id) FILTER (EXISTS (SELECT 1 FROM active p WHERE p.customer_id = a.customer_id AND p.month < a.month)
           AND NOT EXISTS (SELECT 1 FROM active p WHERE p.customer_id = a.customer_id AND p.month = a.month - INTERVAL 1 MONTH)) AS returned_customers
  FROM calendar c LEFT JOIN active a ON a.month = c.order_month GROUP BY 1
), gone AS (
  SELECT c.order_month, count(p.customer_id) AS previous,
         count(p.customer_id) FILTER (NOT EXISTS (SELECT 1 FROM active a WHERE a.customer_id = p.customer_id AND a.month = p.month + INTERVAL 1 MONTH)) AS lost
  FROM calendar c LEFT JOIN active p ON p.month = c.order_month - INTERVAL 1 MONTH GROUP BY 1
)
SELECT order_month, active_customers, new_customers, returned_customers, lost AS lost_customers,
       CASE WHEN previous > 0 THEN lost / previous END AS churn_rate
FROM now JOIN gone USING (order_month)
