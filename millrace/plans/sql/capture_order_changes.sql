-- Change rows between the mid-2024 orders and today's orders without ids ending in 7.
WITH o AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_timestamp DESC,
             order_status DESC NULLS LAST, total_amount DESC NULLS LAST,
         customer_id DESC NULLS LAST, order_date DESC NULLS LAST, payment_method DESC NULLS LAST, total_amount DESC NULLS LAST, discount_applied DESC NULLS LAST, shipping_region DESC NULLS LAST, supplier_id DESC NULLS LAST, updated_timestamp DESC NULLS LAST, source_system DESC NULLS LAST, comments DESC NULLS LAST) AS rn
           FROM shop_orders WHERE order_id IS NOT NULL AND updated_timestamp < TIMESTAMP '2024-07-01') WHERE rn = 1),
n AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_timestamp DESC,
             order_status DESC NULLS LAST, total_amount DESC NULLS LAST,
         customer_id DESC NULLS LAST, order_date DESC NULLS LAST, payment_method DESC NULLS LAST, total_amount DESC NULLS LAST, discount_applied DESC NULLS LAST, shipping_region DESC NULLS LAST, supplier_id DESC NULLS LAST, updated_timestamp DESC NULLS LAST, source_system DESC NULLS LAST, comments DESC NULLS LAST) AS rn
           FROM shop_orders WHERE order_id IS NOT NULL) WHERE rn = 1 AND order_id NOT LIKE '%7')
SELECT coalesce(n.order_id, o.order_id) AS order_id,
  CASE WHEN o.order_id IS NULL THEN 'INSERT' WHEN n.order_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change_action,
  CASE WHEN n.order_id IS NULL THEN o.order_status ELSE n.order_status END AS order_status,
  CASE WHEN n.order_id IS NULL THEN o.total_amount ELSE n.total_amount END AS total_amount,
  CASE WHEN n.order_id IS NULL THEN o.updated_timestamp ELSE n.updated_timestamp END AS updated_timestamp
FROM o FULL OUTER JOIN n ON o.order_id = n.order_id
WHERE o.order_id IS NULL OR n.order_id IS NULL OR o.customer_id IS DISTINCT FROM n.customer_id
   OR o.order_date IS DISTINCT FROM n.order_date
   OR o.order_status IS DISTINCT FROM n.order_status
   OR o.payment_method IS DISTINCT FROM n.payment_method
   OR o.total_amount IS DISTINCT FROM n.total_amount
   OR o.discount_applied IS DISTINCT FROM n.discount_applied
   OR o.shipping_region IS DISTINCT FROM n.shipping_region
   OR o.supplier_id IS DISTINCT FROM n.supplier_id
   OR o.updated_timestamp IS DISTINCT FROM n.updated_timestamp
   OR o.source_system IS DISTINCT FROM n.source_system
   OR o.comments IS DISTINCT FROM n.comments
