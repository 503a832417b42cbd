-- Contact masking for an analyst.
SELECT customer_id, customer_name, '***MASKED***' AS email,
       CASE WHEN phone_number IS NOT NULL THEN 'XXX-XXX-' || right(phone_number, 4) END AS phone_number, region
FROM shoppers
