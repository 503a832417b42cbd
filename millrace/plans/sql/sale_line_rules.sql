-- Failed business rules per sale line.
SELECT sale_id, loaded_at, 'negative_quantity' AS rule FROM order_lines WHERE quantity < 0
UNION ALL SELECT sale_id, loaded_at, 'zero_quantity' FROM order_lines WHERE quantity = 0
UNION ALL SELECT sale_id, loaded_at, 'missing_quantity' FROM order_lines WHERE quantity IS NULL
UNION ALL SELECT sale_id, loaded_at, 'missing_unit_price' FROM order_lines WHERE unit_price IS NULL
UNION ALL SELECT sale_id, loaded_at, 'negative_tax' FROM order_lines WHERE tax_amount < 0
