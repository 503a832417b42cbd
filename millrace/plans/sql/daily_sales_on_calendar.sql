-- Net sales per day on every calendar day of the sales period.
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
days AS (SELECT CAST(unnest(generate_series(min(sale_date)::TIMESTAMP, max(sale_date)::TIMESTAMP,
                 INTERVAL 1 DAY)) AS DATE) AS date_day FROM order_lines),
daily AS (SELECT sale_date AS date_day, count(*) AS sales_count,
                 CAST(sum(net_amount) AS DECIMAL(38,2)) AS total_net FROM fact_sales GROUP BY sale_date)
SELECT d.date_day, CAST(coalesce(s.sales_count, 0) AS BIGINT) AS sales_count, s.total_net
FROM days d LEFT JOIN daily s ON d.date_day = s.date_day
