-- Quantity sold of each catalog item priced between 20 and 30.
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
)
SELECT i.item_id, any_value(i.item_name) AS item_name, any_value(i.unit_price) AS unit_price, coalesce(sum(s.quantity), 0) AS quantity_sold
FROM catalog_items i LEFT JOIN fact_sales s ON s.item_id = i.item_id
WHERE i.unit_price > 20 AND i.unit_price < 30 GROUP BY i.item_id
