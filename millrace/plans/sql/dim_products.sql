-- Catalog items as stored.
SELECT item_id, item_name, brand, category_id, category_name, bu_id, bu_name, unit_price, is_active
FROM catalog_items
