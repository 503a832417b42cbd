-- Customer version valid at 2024-06-30.
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, updated_timestamp
             ORDER BY email DESC NULLS LAST, customer_name DESC NULLS LAST,
             customer_name DESC NULLS LAST, customer_type DESC NULLS LAST, region DESC NULLS LAST, signup_date DESC NULLS LAST, is_active DESC NULLS LAST, loyalty_score DESC NULLS LAST, email DESC NULLS LAST, phone_number DESC NULLS LAST, referred_by DESC NULLS LAST) AS rn FROM (SELECT DISTINCT * FROM shoppers)) WHERE rn = 1),
h AS (SELECT customer_id, customer_name, region, email, loyalty_score, updated_timestamp AS valid_from,
       lead(updated_timestamp) OVER (PARTITION BY customer_id ORDER BY updated_timestamp) AS valid_to FROM v)
SELECT customer_id, customer_name, region, email, loyalty_score, valid_from FROM h
WHERE valid_from <= TIMESTAMP '2024-06-30' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-06-30')
