-- NULL count of every order column.
SELECT name AS column_name, nulls AS null_count, (SELECT count(*) FROM shop_orders) AS row_count
FROM (UNPIVOT (SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
   count(*) FILTER (WHERE order_date IS NULL) AS order_date, count(*) FILTER (WHERE order_status IS NULL) AS order_status,
   count(*) FILTER (WHERE payment_method IS NULL) AS payment_method, count(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
   count(*) FILTER (WHERE discount_applied IS NULL) AS discount_applied, count(*) FILTER (WHERE shipping_region IS NULL) AS shipping_region,
   count(*) FILTER (WHERE supplier_id IS NULL) AS supplier_id, count(*) FILTER (WHERE updated_timestamp IS NULL) AS updated_timestamp,
   count(*) FILTER (WHERE source_system IS NULL) AS source_system, count(*) FILTER (WHERE comments IS NULL) AS comments FROM shop_orders)
 ON COLUMNS(*) INTO NAME name VALUE nulls)
