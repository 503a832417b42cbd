-- Feed rows whose email lacks the at sign.
SELECT customer_id, email FROM customer_feed WHERE email IS NULL OR position('@' IN email) = 0
