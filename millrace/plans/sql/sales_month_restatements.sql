-- Every month's report of all sale months, rebuilt from the lines known by then.
WITH reports AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)), INTERVAL 1 MONTH)) AS DATE) AS report_month
  FROM order_lines
), known AS (
  SELECT r.report_month, l.*, row_number() OVER (PARTITION BY r.report_month, sale_id ORDER BY loaded_at DESC) AS rn
  FROM reports r JOIN order_lines l ON l.loaded_at < r.report_month + INTERVAL 1 MONTH
), totals AS (
  SELECT report_month, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, count(*) AS sales_count,
         CAST(sum(round(CAST(quantity AS DECIMAL(12,2)) * CAST(unit_price AS DECIMAL(12,2)), 2) + coalesce(tax_amount, 0)) AS DECIMAL(38,2)) AS total_net
  FROM known WHERE rn = 1 GROUP BY 1, 2
)
SELECT t.report_month, t.sale_month, t.sales_count, t.total_net,
       CAST(coalesce(t.total_net, 0) - coalesce(p.total_net, 0) AS DECIMAL(38,2)) AS net_change
FROM totals t LEFT JOIN totals p ON p.sale_month = t.sale_month AND p.report_month = t.report_month - INTERVAL 1 MONTH
