-- Not-null tests on the retail sources.
SELECT *, failing_rows = 0 AS passed FROM (
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS failing_rows FROM shop_orders
UNION ALL SELECT 'shop_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM shop_orders
UNION ALL SELECT 'order_lines', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM order_lines
UNION ALL SELECT 'shoppers', 'email', count(*) FILTER (WHERE email IS NULL) FROM shoppers
UNION ALL SELECT 'supplier_feed', 'rating', count(*) FILTER (WHERE rating IS NULL) FROM supplier_feed)
