-- Before and after values of every change.
WITH d AS (SELECT DISTINCT * FROM order_changes)
SELECT change_id, order_id, action,
  lag(CASE WHEN action <> 'DELETE' THEN order_status END) OVER w AS before_status,
  lag(CASE WHEN action <> 'DELETE' THEN total_amount END) OVER w AS before_amount,
  CASE WHEN action <> 'DELETE' THEN order_status END AS after_status,
  CASE WHEN action <> 'DELETE' THEN total_amount END AS after_amount
FROM d WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id)
