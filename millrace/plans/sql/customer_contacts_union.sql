-- Contacts of both customer sources aligned by name.
SELECT customer_id, email, phone_number, CAST(NULL AS VARCHAR) AS mobile, 'a' AS source FROM shoppers
UNION ALL
SELECT customer_id, email, NULL, mobile, 'b' FROM customer_feed
