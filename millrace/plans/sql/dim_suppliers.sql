-- Supplier dimension with rating band and surrogate key.
WITH ranked_sup AS (
  SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY onboard_date DESC,
         rating DESC NULLS LAST, supplier_name DESC NULLS LAST) AS rn FROM supplier_feed
), stg_suppliers AS (
  SELECT supplier_id, array_to_string(list_transform(string_split(supplier_name, ''), lambda ch, i: case when i = 1 or string_split(supplier_name, '')[i-1] in (' ', chr(9)) then upper(ch) else lower(ch) end), '') AS supplier_name, array_to_string(list_transform(string_split(supplier_type, ''), lambda ch, i: case when i = 1 or string_split(supplier_type, '')[i-1] in (' ', chr(9)) then upper(ch) else lower(ch) end), '') AS supplier_type,
         upper(country) AS country, CAST(coalesce(rating, 0) AS DECIMAL(3,1)) AS rating,
         onboard_date, CAST(date_trunc('month', onboard_date) AS DATE) AS onboard_month, is_preferred
  FROM ranked_sup WHERE rn = 1
)
SELECT md5(supplier_id || '-' || strftime(onboard_date, '%Y-%m-%d')) AS supplier_key, supplier_id,
       supplier_name, supplier_type, country, rating,
       CASE WHEN rating >= 4.5 THEN 'Excellent' WHEN rating BETWEEN 3.5 AND 4.49 THEN 'Good'
            WHEN rating BETWEEN 2.5 AND 3.49 THEN 'Average' ELSE 'Poor' END AS rating_band,
       onboard_date, onboard_month
FROM stg_suppliers
