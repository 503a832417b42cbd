-- One trimmed row per space-separated comment token.
SELECT order_id, updated_timestamp, CAST(pos AS INTEGER) AS position, trim(w) AS word
FROM (SELECT order_id, updated_timestamp, unnest(string_split(comments, ' ')) AS w,
             generate_subscripts(string_split(comments, ' '), 1) AS pos
      FROM shop_orders WHERE comments IS NOT NULL)
