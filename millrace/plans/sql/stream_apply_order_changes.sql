-- Orders after the change feed is applied batch by batch in batch_id order.
WITH ranked_cur AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_timestamp DESC,
         order_status DESC NULLS LAST, total_amount DESC NULLS LAST,
         customer_id DESC NULLS LAST, order_date DESC NULLS LAST, payment_method DESC NULLS LAST, total_amount DESC NULLS LAST, discount_applied DESC NULLS LAST, shipping_region DESC NULLS LAST, supplier_id DESC NULLS LAST, updated_timestamp DESC NULLS LAST, source_system DESC NULLS LAST, comments DESC NULLS LAST) AS rn
  FROM shop_orders WHERE order_id IS NOT NULL
), cur AS (
  SELECT order_id, customer_id, order_date, order_status, total_amount FROM ranked_cur WHERE rn = 1
), per_batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, batch_id ORDER BY changed_at DESC, change_id DESC) AS rn
                 FROM order_changes) WHERE rn = 1
), final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC) AS rk FROM per_batch) WHERE rk = 1
), deletes AS (
  SELECT p.order_id, true AS deleted_before FROM per_batch p JOIN final f ON p.order_id = f.order_id
  WHERE p.action = 'DELETE' AND p.batch_id < f.batch_id GROUP BY 1
)
SELECT coalesce(t.order_id, f.order_id) AS order_id,
       CASE WHEN f.order_id IS NULL OR (t.order_id IS NOT NULL AND d.deleted_before IS NULL) THEN t.customer_id END AS customer_id,
       CASE WHEN f.order_id IS NULL OR (t.order_id IS NOT NULL AND d.deleted_before IS NULL) THEN t.order_date END AS order_date,
       CASE WHEN f.order_id IS NOT NULL THEN f.order_status ELSE t.order_status END AS order_status,
       CASE WHEN f.order_id IS NOT NULL THEN f.total_amount ELSE t.total_amount END AS total_amount
FROM cur t FULL OUTER JOIN final f ON t.order_id = f.order_id
LEFT JOIN deletes d ON d.order_id = f.order_id
WHERE coalesce(f.action, '') <> 'DELETE'
