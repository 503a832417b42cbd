-- Snapshot history by checked columns over three runs.
WITH d AS (SELECT DISTINCT * FROM shoppers),
runs(run_at) AS (VALUES (TIMESTAMP '2023-01-01'), (TIMESTAMP '2024-01-01'), (TIMESTAMP '2025-01-01')),
src AS (SELECT * FROM (SELECT r.run_at, d.customer_id, d.email, d.region,
          row_number() OVER (PARTITION BY r.run_at, d.customer_id ORDER BY d.updated_timestamp DESC,
                             d.email DESC NULLS LAST, d.customer_name DESC NULLS LAST,
                             d.customer_name DESC NULLS LAST, d.customer_type DESC NULLS LAST, d.region DESC NULLS LAST, d.signup_date DESC NULLS LAST, d.is_active DESC NULLS LAST, d.loyalty_score DESC NULLS LAST, d.email DESC NULLS LAST, d.phone_number DESC NULLS LAST, d.referred_by DESC NULLS LAST) AS rn
        FROM runs r JOIN d ON d.updated_timestamp < r.run_at) WHERE rn = 1),
marked AS (SELECT *, lag(run_at) OVER w AS prev_run, lag(email) OVER w AS prev_email, lag(region) OVER w AS prev_region
           FROM src WINDOW w AS (PARTITION BY customer_id ORDER BY run_at)),
opened AS (SELECT * FROM marked WHERE prev_run IS NULL OR email IS DISTINCT FROM prev_email OR region IS DISTINCT FROM prev_region)
SELECT customer_id, email, region, run_at AS valid_from,
       lead(run_at) OVER (PARTITION BY customer_id ORDER BY run_at) AS valid_to
FROM opened
