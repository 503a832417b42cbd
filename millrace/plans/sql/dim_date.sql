-- One row per day across the sale dates.
SELECT CAST(d AS DATE) AS date_day, CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id,
       CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year
FROM (SELECT unnest(generate_series(min(sale_date)::TIMESTAMP, max(sale_date)::TIMESTAMP, INTERVAL 1 DAY)) AS d
      FROM order_lines)
