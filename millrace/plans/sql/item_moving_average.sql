-- Trailing three-row average of daily item quantity.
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
d AS (SELECT item_id, sale_date, CAST(sum(quantity) AS DECIMAL(38,2)) AS daily_quantity FROM fact_sales GROUP BY 1, 2)
SELECT item_id, sale_date, daily_quantity,
       avg(daily_quantity::DOUBLE) OVER (PARTITION BY item_id ORDER BY sale_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM d
