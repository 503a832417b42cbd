-- Non-null foreign keys without a parent.
SELECT 'order_lines.order_id' AS test, order_id AS key_value, count(*) AS child_rows FROM order_lines
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'order_lines.item_id', item_id, count(*) FROM order_lines
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM catalog_items WHERE item_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'shop_orders.customer_id', customer_id, count(*) FROM shop_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) GROUP BY 2
