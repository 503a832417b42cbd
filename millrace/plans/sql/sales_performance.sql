-- Dashboard of the last 13 months from 2025-01-01.
WITH ranked_lines AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn FROM order_lines
), fact_sales AS (
  SELECT sale_id, order_id, item_id, CAST(quantity AS DECIMAL(12,2)) AS quantity,
         CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
         CAST(round(CAST(quantity AS DECIMAL(12,2)) * CAST(unit_price AS DECIMAL(12,2)), 2) AS DECIMAL(18,2)) AS gross_amount,
         CAST(coalesce(tax_amount, 0) AS DECIMAL(12,2)) AS tax_amount,
         CAST(round(CAST(quantity AS DECIMAL(12,2)) * CAST(unit_price AS DECIMAL(12,2)), 2) + coalesce(tax_amount, 0) AS DECIMAL(18,2)) AS net_amount,
         sale_date, channel, promo_code
  FROM ranked_lines WHERE rn = 1
),
recent AS (SELECT * FROM fact_sales WHERE sale_date >= DATE '2023-12-01'),
monthly AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS metric_date,
         CAST(sum(quantity * unit_price) AS DECIMAL(38,4)) AS total_sales,
         CAST(sum(quantity) AS DECIMAL(38,2)) AS total_quantity
  FROM recent GROUP BY 1),
items AS (
  SELECT item_id, CAST(sum(quantity * unit_price) AS DECIMAL(38,4)) AS total_sales,
         CAST(sum(quantity) AS DECIMAL(38,2)) AS total_quantity
  FROM recent GROUP BY 1)
SELECT 'monthly_sales' AS metric_type, metric_date, total_sales, total_quantity, CAST(NULL AS VARCHAR) AS item_id FROM monthly
UNION ALL
SELECT 'highest_sales_month', metric_date, total_sales, NULL, NULL FROM monthly WHERE total_sales = (SELECT max(total_sales) FROM monthly)
UNION ALL
SELECT 'lowest_sales_month', metric_date, total_sales, NULL, NULL FROM monthly WHERE total_sales = (SELECT min(total_sales) FROM monthly)
UNION ALL
SELECT 'highest_ordered_item', NULL, total_sales, total_quantity, item_id FROM items WHERE total_quantity = (SELECT max(total_quantity) FROM items)
UNION ALL
SELECT 'lowest_ordered_item', NULL, total_sales, total_quantity, item_id FROM items WHERE total_quantity = (SELECT min(total_quantity) FROM items)
