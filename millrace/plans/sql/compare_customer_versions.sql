-- Mismatches between each customer's first and latest version in columns 2-4 and 6-9.
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_timestamp, email DESC NULLS LAST, customer_name DESC NULLS LAST,
         customer_name DESC NULLS LAST, customer_type DESC NULLS LAST, region DESC NULLS LAST, signup_date DESC NULLS LAST, is_active DESC NULLS LAST, loyalty_score DESC NULLS LAST, email DESC NULLS LAST, phone_number DESC NULLS LAST, referred_by DESC NULLS LAST, updated_timestamp DESC NULLS LAST) AS rn FROM shoppers) WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_timestamp DESC, email DESC NULLS LAST, customer_name DESC NULLS LAST,
         customer_name DESC NULLS LAST, customer_type DESC NULLS LAST, region DESC NULLS LAST, signup_date DESC NULLS LAST, is_active DESC NULLS LAST, loyalty_score DESC NULLS LAST, email DESC NULLS LAST, phone_number DESC NULLS LAST, referred_by DESC NULLS LAST, updated_timestamp DESC NULLS LAST) AS rn FROM shoppers) WHERE rn = 1)
SELECT a.customer_id, 2 AS position, 'customer_name' AS column_name, CAST(a.customer_name AS VARCHAR) AS a_value, CAST(b.customer_name AS VARCHAR) AS b_value
FROM a JOIN b ON a.customer_id = b.customer_id WHERE a.customer_name IS DISTINCT FROM b.customer_name
UNION ALL SELECT a.customer_id, 3 AS position, 'customer_type' AS column_name, CAST(a.customer_type AS VARCHAR) AS a_value, CAST(b.customer_type AS VARCHAR) AS b_value
FROM a JOIN b ON a.customer_id = b.customer_id WHERE a.customer_type IS DISTINCT FROM b.customer_type
UNION ALL SELECT a.customer_id, 4 AS position, 'region' AS column_name, CAST(a.region AS VARCHAR) AS a_value, CAST(b.region AS VARCHAR) AS b_value
FROM a JOIN b ON a.customer_id = b.customer_id WHERE a.region IS DISTINCT FROM b.region
UNION ALL SELECT a.customer_id, 6 AS position, 'is_active' AS column_name, CAST(a.is_active AS VARCHAR) AS a_value, CAST(b.is_active AS VARCHAR) AS b_value
FROM a JOIN b ON a.customer_id = b.customer_id WHERE a.is_active IS DISTINCT FROM b.is_active
UNION ALL SELECT a.customer_id, 7 AS position, 'loyalty_score' AS column_name, CAST(a.loyalty_score AS VARCHAR) AS a_value, CAST(b.loyalty_score AS VARCHAR) AS b_value
FROM a JOIN b ON a.customer_id = b.customer_id WHERE a.loyalty_score IS DISTINCT FROM b.loyalty_score
UNION ALL SELECT a.customer_id, 8 AS position, 'email' AS column_name, CAST(a.email AS VARCHAR) AS a_value, CAST(b.email AS VARCHAR) AS b_value
FROM a JOIN b ON a.customer_id = b.customer_id WHERE a.email IS DISTINCT FROM b.email
UNION ALL SELECT a.customer_id, 9 AS position, 'phone_number' AS column_name, CAST(a.phone_number AS VARCHAR) AS a_value, CAST(b.phone_number AS VARCHAR) AS b_value
FROM a JOIN b ON a.customer_id = b.customer_id WHERE a.phone_number IS DISTINCT FROM b.phone_number
