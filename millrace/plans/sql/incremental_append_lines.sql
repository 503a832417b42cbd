-- Append-only load in two runs on the load time mark.
SELECT * FROM order_lines WHERE loaded_at < TIMESTAMP '2024-07-01'
UNION ALL
SELECT * FROM order_lines WHERE loaded_at > (SELECT max(loaded_at) FROM order_lines WHERE loaded_at < TIMESTAMP '2024-07-01')
