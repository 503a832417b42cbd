-- Daily totals per currency and status of the typed payment events.
WITH p AS (
  SELECT *, json_valid(payload) AND json_type(payload) = 'OBJECT'
           AND coalesce(json_type(payload, '$.txn_id') = 'VARCHAR', false)
           AND coalesce(json_type(payload, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false)
           AND coalesce(json_type(payload, '$.timestamp') = 'VARCHAR', false)
           AND (regexp_matches(payload->>'timestamp', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$')
                OR regexp_matches(payload->>'timestamp', '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'))
           AND try_strptime(replace(replace(payload->>'timestamp', 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S') IS NOT NULL AS good
  FROM payment_events
), typed AS (
  SELECT payload->>'txn_id' AS txn_id, CAST(payload->>'amount' AS DECIMAL(10,2)) AS amount,
         payload->>'currency' AS currency, payload->>'status' AS status,
         CAST(strptime(replace(replace(payload->>'timestamp', 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time,
         received_at, event_offset,
         row_number() OVER (PARTITION BY payload->>'txn_id' ORDER BY event_offset) AS rn
  FROM p WHERE good
)
SELECT CAST(event_time AS DATE) AS event_date, upper(trim(currency)) AS currency, upper(trim(status)) AS status,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM typed WHERE rn = 1 GROUP BY 1, 2, 3
