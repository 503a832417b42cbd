-- Daily item quantity with gaps interpolated.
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
k AS (SELECT item_id, sale_date, sum(quantity)::DOUBLE AS q FROM fact_sales WHERE quantity IS NOT NULL GROUP BY 1, 2),
spine AS (SELECT item_id, CAST(unnest(generate_series(min(sale_date)::TIMESTAMP, max(sale_date)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM k GROUP BY 1),
s AS (SELECT s.item_id, s.sale_date, k.q,
        (SELECT max(k2.sale_date) FROM k k2 WHERE k2.item_id = s.item_id AND k2.sale_date <= s.sale_date) AS d0,
        (SELECT min(k2.sale_date) FROM k k2 WHERE k2.item_id = s.item_id AND k2.sale_date >= s.sale_date) AS d1
      FROM spine s LEFT JOIN k ON k.item_id = s.item_id AND k.sale_date = s.sale_date)
SELECT s.item_id, s.sale_date,
  CASE WHEN s.q IS NOT NULL THEN s.q ELSE k0.q + (k1.q - k0.q) * (s.sale_date - s.d0) / (s.d1 - s.d0) END AS quantity,
  s.q IS NULL AS is_interpolated
FROM s JOIN k k0 ON k0.item_id = s.item_id AND k0.sale_date = s.d0
       JOIN k k1 ON k1.item_id = s.item_id AND k1.sale_date = s.d1
