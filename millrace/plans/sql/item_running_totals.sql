-- Running quantity per item by rows and by day.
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
SELECT sale_id, item_id, sale_date, quantity,
  CAST(sum(quantity) OVER (PARTITION BY item_id ORDER BY sale_date, sale_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_rows,
  CAST(sum(quantity) OVER (PARTITION BY item_id ORDER BY sale_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_range
FROM fact_sales
