-- Sale ids landed more than once.
SELECT sale_id, count(*) AS occurrences, count(DISTINCT loaded_at) AS versions FROM order_lines GROUP BY 1 HAVING count(*) > 1
