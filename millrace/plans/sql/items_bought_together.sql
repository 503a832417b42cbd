-- Pairs of items that share orders, with their lift.
WITH fact_sales AS (
  SELECT sale_id, order_id, item_id, sale_date,
         round(CAST(quantity AS DECIMAL(12,2)) * CAST(unit_price AS DECIMAL(12,2)), 2) + coalesce(tax_amount, 0) AS net_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn FROM order_lines)
  WHERE rn = 1
), baskets AS (
  SELECT order_id, list_sort(list(DISTINCT item_id)) AS items FROM fact_sales GROUP BY 1
), holding AS (
  SELECT item, count(*) AS n FROM (SELECT unnest(items) AS item FROM baskets) GROUP BY 1
), pairs AS (
  SELECT item_a, unnest(items) AS item_b FROM (SELECT unnest(items) AS item_a, items FROM baskets)
)
SELECT item_a, item_b, count(*) AS baskets_both, a.n AS baskets_a, b.n AS baskets_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(*) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN holding a ON a.item = item_a JOIN holding b ON b.item = item_b
WHERE item_a < item_b GROUP BY item_a, item_b, a.n, b.n
