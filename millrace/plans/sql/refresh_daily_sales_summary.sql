-- Daily sales summary equal to one computed from the whole fact.
WITH f AS (SELECT sale_id, order_id, item_id, CAST(quantity AS DECIMAL(12,2)) AS quantity,
         CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
         CAST(round(CAST(quantity AS DECIMAL(12,2)) * CAST(unit_price AS DECIMAL(12,2)), 2) AS DECIMAL(18,2)) AS gross_amount,
         CAST(coalesce(tax_amount, 0) AS DECIMAL(12,2)) AS tax_amount,
         CAST(round(CAST(quantity AS DECIMAL(12,2)) * CAST(unit_price AS DECIMAL(12,2)), 2) + coalesce(tax_amount, 0) AS DECIMAL(18,2)) AS net_amount,
         sale_date, channel, promo_code
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn FROM order_lines ) WHERE rn = 1)
SELECT sale_date, count(DISTINCT sale_id) AS sales_count, CAST(sum(net_amount) AS DECIMAL(38,2)) AS total_net
FROM f GROUP BY 1
