-- Item ranks by monthly net sales.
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
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, item_id,
             CAST(sum(net_amount) AS DECIMAL(38,2)) AS total_net FROM fact_sales GROUP BY 1, 2)
SELECT sale_month, item_id, total_net,
  CAST(rank() OVER (PARTITION BY sale_month ORDER BY total_net DESC NULLS LAST) AS INTEGER) AS sales_rank,
  CAST(dense_rank() OVER (PARTITION BY sale_month ORDER BY total_net DESC NULLS LAST) AS INTEGER) AS dense_rank,
  rank() OVER (PARTITION BY sale_month ORDER BY total_net DESC NULLS LAST)
    + (count(*) OVER (PARTITION BY sale_month, total_net) - 1) / 2.0 AS average_rank
FROM m
