-- High-water-mark upsert of order versions in two runs.
WITH src AS (SELECT * FROM shop_orders WHERE order_id IS NOT NULL),
run1 AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_timestamp DESC,
             order_status DESC NULLS LAST, total_amount DESC NULLS LAST,
         customer_id DESC NULLS LAST, order_date DESC NULLS LAST, payment_method DESC NULLS LAST, total_amount DESC NULLS LAST, discount_applied DESC NULLS LAST, shipping_region DESC NULLS LAST, supplier_id DESC NULLS LAST, updated_timestamp DESC NULLS LAST, source_system DESC NULLS LAST, comments DESC NULLS LAST) AS rn
           FROM src WHERE updated_timestamp < TIMESTAMP '2024-07-01') WHERE rn = 1),
delta AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_timestamp DESC,
             order_status DESC NULLS LAST, total_amount DESC NULLS LAST,
         customer_id DESC NULLS LAST, order_date DESC NULLS LAST, payment_method DESC NULLS LAST, total_amount DESC NULLS LAST, discount_applied DESC NULLS LAST, shipping_region DESC NULLS LAST, supplier_id DESC NULLS LAST, updated_timestamp DESC NULLS LAST, source_system DESC NULLS LAST, comments DESC NULLS LAST) AS rn
           FROM src WHERE updated_timestamp > (SELECT max(updated_timestamp) FROM run1)) WHERE rn = 1)
SELECT * FROM run1 WHERE order_id NOT IN (SELECT order_id FROM delta)
UNION ALL SELECT * FROM delta
