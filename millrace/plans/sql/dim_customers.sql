-- Customer dimension with loyalty tier and surrogate key.
WITH stg_customers AS (
  SELECT customer_id, upper(regexp_replace(customer_name, '^\s+|\s+$', '', 'g')) AS customer_name,
         lower(customer_type) AS customer_type, array_to_string(list_transform(string_split(region, ''), lambda ch, i: case when i = 1 or string_split(region, '')[i-1] in (' ', chr(9)) then upper(ch) else lower(ch) end), '') AS region, signup_date, is_active,
         CAST(coalesce(loyalty_score, 0) AS DECIMAL(5,2)) AS loyalty_score, lower(email) AS email,
         regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_number, updated_timestamp
  FROM shoppers WHERE is_active
)
SELECT md5(customer_id || '-' || customer_type) AS customer_key, customer_id,
       array_to_string(list_transform(string_split(customer_name, ''), lambda ch, i: case when i = 1 or string_split(customer_name, '')[i-1] in (' ', chr(9)) then upper(ch) else lower(ch) end), '') AS customer_name, customer_type, region, loyalty_score,
       CASE WHEN loyalty_score >= 80 THEN 'Platinum'
            WHEN loyalty_score BETWEEN 50 AND 79 THEN 'Gold'
            WHEN loyalty_score BETWEEN 30 AND 49 THEN 'Silver' ELSE 'Bronze' END AS loyalty_tier,
       email, phone_number, signup_date
FROM stg_customers
