-- Sales fact after two runs, the second with another column in place of the promo code.
WITH run1 AS (
  SELECT *, 1 AS run FROM order_lines WHERE loaded_at < TIMESTAMP '2024-07-01'
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1),
run2 AS (
  SELECT *, 2 AS run FROM order_lines WHERE sale_date >= (SELECT max(sale_date) - 90 FROM run1)),
merged AS (
  SELECT * FROM (SELECT * FROM run1 UNION ALL SELECT * FROM run2)
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC, run DESC) = 1)
SELECT sale_id, order_id, item_id, CAST(quantity AS DECIMAL(12,2)) AS quantity,
       CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
       CAST(round(CAST(quantity AS DECIMAL(12,2)) * CAST(unit_price AS DECIMAL(12,2)), 2) AS DECIMAL(18,2)) AS gross_amount,
       CAST(coalesce(tax_amount, 0) AS DECIMAL(12,2)) AS tax_amount,
       CAST(round(CAST(quantity AS DECIMAL(12,2)) * CAST(unit_price AS DECIMAL(12,2)), 2) + coalesce(tax_amount, 0) AS DECIMAL(18,2)) AS net_amount,
       sale_date, channel, CASE WHEN run = 2 THEN loaded_at END AS updated_timestamp
FROM merged
