-- Pincode and mobile values of the wrong length.
SELECT customer_id, 'pincode' AS column_name, regexp_replace(pincode, '^\s+|\s+$', '', 'g') AS value, CAST(length(regexp_replace(pincode, '^\s+|\s+$', '', 'g')) AS INTEGER) AS length
FROM customer_feed WHERE pincode IS NOT NULL AND length(regexp_replace(pincode, '^\s+|\s+$', '', 'g')) <> 6
UNION ALL
SELECT customer_id, 'mobile', regexp_replace(mobile, '^\s+|\s+$', '', 'g'), CAST(length(regexp_replace(mobile, '^\s+|\s+$', '', 'g')) AS INTEGER)
FROM customer_feed WHERE mobile IS NOT NULL AND length(regexp_replace(mobile, '^\s+|\s+$', '', 'g')) <> 10
