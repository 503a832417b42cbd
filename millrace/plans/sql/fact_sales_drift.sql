-- Sales that the incremental fact misses or holds with other values than a full rebuild.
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
), incremental AS (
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
       sale_date, channel, promo_code
FROM merged
), drifted AS (SELECT * FROM fact_sales EXCEPT SELECT * FROM incremental)
SELECT d.sale_id, CASE WHEN i.sale_id IS NULL THEN 'missing' ELSE 'outdated' END AS drift, d.sale_date,
       d.net_amount AS full_net, i.net_amount AS incremental_net
FROM drifted d LEFT JOIN incremental i ON i.sale_id = d.sale_id
