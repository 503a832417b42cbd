-- Newest row age per source at 2025-01-01.
WITH n AS (SELECT 'order_lines' AS source, max(loaded_at) AS newest FROM order_lines UNION ALL SELECT 'shop_orders' AS source, max(updated_timestamp) AS newest FROM shop_orders UNION ALL SELECT 'shoppers' AS source, max(updated_timestamp) AS newest FROM shoppers
  UNION ALL SELECT 'payment_events' AS source, max(received_at) AS newest FROM payment_events UNION ALL SELECT 'order_changes' AS source, max(changed_at) AS newest FROM order_changes)
SELECT source, newest, date_diff('minute', date_trunc('minute', newest), TIMESTAMP '2025-01-01 00:00:00') AS age_minutes,
       date_diff('minute', date_trunc('minute', newest), TIMESTAMP '2025-01-01 00:00:00') > 1440 AS is_stale
FROM n
