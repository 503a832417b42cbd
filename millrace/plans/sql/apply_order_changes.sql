-- Change feed merged into the current orders.
WITH ranked_cur AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_timestamp DESC,
         order_status DESC NULLS LAST, total_amount DESC NULLS LAST,
         customer_id DESC NULLS LAST, order_date DESC NULLS LAST, payment_method DESC NULLS LAST, total_amount DESC NULLS LAST, discount_applied DESC NULLS LAST, shipping_region DESC NULLS LAST, supplier_id DESC NULLS LAST, updated_timestamp DESC NULLS LAST, source_system DESC NULLS LAST, comments DESC NULLS LAST) AS rn
  FROM shop_orders WHERE order_id IS NOT NULL
), cur AS (
  SELECT order_id, customer_id, order_date, order_status, total_amount FROM ranked_cur WHERE rn = 1
), lastc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn
                 FROM order_changes ) WHERE rn = 1
), merged AS (
  SELECT coalesce(t.order_id, c.order_id) AS order_id,
         CASE WHEN t.order_id IS NOT NULL THEN t.customer_id END AS customer_id,
         CASE WHEN t.order_id IS NOT NULL THEN t.order_date END AS order_date,
         CASE WHEN c.order_id IS NOT NULL THEN c.order_status ELSE t.order_status END AS order_status,
         CASE WHEN c.order_id IS NOT NULL THEN c.total_amount ELSE t.total_amount END AS total_amount
  FROM cur t FULL OUTER JOIN lastc c ON t.order_id = c.order_id
  WHERE coalesce(c.action, '') <> 'DELETE'
)
SELECT * FROM merged
