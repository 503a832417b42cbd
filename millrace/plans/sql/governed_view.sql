-- East customers with masked contacts.
WITH stg_customers AS (
  SELECT customer_id, upper(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')) AS customer_name,
         lower(customer_type) AS customer_type, array_to_string(list_transform(string_split(region, ''), lambda ch, i: case when i = 1 or string_split(region, '')[i-1] in (' ', chr(9)) then upper(ch) else lower(ch) end), '') AS region, signup_date, is_active,
         CAST(coalesce(loyalty_score, 0) AS DECIMAL(5,2)) AS loyalty_score, lower(email) AS email,
         regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_number, updated_timestamp
  FROM shoppers WHERE is_active
)
SELECT customer_id, customer_name, customer_type, region, '***MASKED***' AS email,
       CASE WHEN phone_number IS NOT NULL THEN 'XXX-XXX-' || right(phone_number, 4) END AS phone_number
FROM stg_customers WHERE region = 'East'
