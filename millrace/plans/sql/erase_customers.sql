-- Rows that the erasure of deactivated customers deletes and updates, per table.
WITH erased AS (SELECT customer_id FROM shoppers GROUP BY customer_id HAVING bool_and(is_active IS NOT NULL AND NOT is_active)),
changes AS (
  SELECT 'shoppers' AS table_name, customer_id IN (FROM erased) AS gone, coalesce(referred_by IN (FROM erased), false) AS changed FROM shoppers
  UNION ALL SELECT 'shop_orders', false, coalesce(customer_id IN (FROM erased), false) FROM shop_orders
  UNION ALL SELECT 'shopper_cities', customer_id IN (FROM erased), false FROM shopper_cities
  UNION ALL SELECT 'ad_engagements', customer_id IN (FROM erased), false FROM ad_engagements
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (gone) AS rows_deleted,
       count(*) FILTER (changed AND NOT gone) AS rows_updated, count(*) FILTER (NOT gone) AS rows_after
FROM changes GROUP BY table_name
