-- Staged raw orders from the good lines of ready extracts.
WITH ext AS (
  SELECT path AS source_path, regexp_extract(path, '^landing/(.+)/[^/]+$', 1) AS source, file_name, modified_at,
         CAST(try_strptime(regexp_extract(file_name, '^orders_(\d{4})_(\d{2})_(\d{2})', 1) || '-' || regexp_extract(file_name, '^orders_(\d{4})_(\d{2})_(\d{2})', 2) || '-' || regexp_extract(file_name, '^orders_(\d{4})_(\d{2})_(\d{2})', 3), '%Y-%m-%d') AS DATE) AS file_date
  FROM landed_files
  WHERE folder = 'landing' AND regexp_matches(file_name, '^orders_\d{4}_\d{2}_\d{2}(_resend)?\.(csv|csv\.gz)$')
), mk AS (
  SELECT DISTINCT regexp_extract(path, '^landing/(.+)/[^/]+$', 1) AS source, CAST(try_strptime(regexp_extract(file_name, '^orders_(\d{4})_(\d{2})_(\d{2})', 1) || '-' || regexp_extract(file_name, '^orders_(\d{4})_(\d{2})_(\d{2})', 2) || '-' || regexp_extract(file_name, '^orders_(\d{4})_(\d{2})_(\d{2})', 3), '%Y-%m-%d') AS DATE) AS file_date
  FROM landed_files WHERE folder = 'landing' AND regexp_matches(file_name, '^orders_\d{4}_\d{2}_\d{2}\.OK$')
), ready AS (
  SELECT * FROM ext e WHERE EXISTS (SELECT 1 FROM mk WHERE mk.source = e.source AND mk.file_date = e.file_date)
), lines AS (
  SELECT path AS source_path, line_no, line,
         list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                          THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS raw_fields
  FROM file_lines WHERE path IN (SELECT source_path FROM ready) AND length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
), data AS (
  SELECT source_path, line_no, line, len(raw_fields) AS n,
         list_transform(raw_fields, lambda x: CASE WHEN regexp_replace(x, '^\s+|\s+$', '', 'g') IN ('', 'NULL', 'null', '\N') THEN NULL ELSE regexp_replace(x, '^\s+|\s+$', '', 'g') END) AS f
  FROM lines WHERE line_no <> 1
), checked AS (
  SELECT *, CASE WHEN n <> 8 THEN 'count'
                 WHEN f[1] IS NULL OR NOT (regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) THEN 'id'
                 WHEN f[4] IS NOT NULL AND NOT (regexp_matches(f[4], '^[+-]?[0-9]+$') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL) THEN 'amount'
                 WHEN f[6] IS NOT NULL AND NOT (regexp_matches(f[6], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') AND try_strptime(f[6], '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'updated_at' END AS err
  FROM data
), good AS (
  SELECT source_path, line_no, CAST(f[1] AS BIGINT) AS id, f[2] AS custid, f[3] AS orderdate, CAST(f[4] AS BIGINT) AS amount,
         f[5] AS status, CAST(strptime(f[6], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS updated_at, f[7] AS comments, f[8] AS source_system
  FROM checked WHERE err IS NULL
),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, source_path DESC, line_no DESC) AS rn FROM good) WHERE rn = 1)
SELECT CAST(id AS VARCHAR) AS order_id, custid AS customer_id,
       CASE WHEN regexp_matches(orderdate, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(orderdate, '%Y-%m-%d') AS DATE) END AS order_date,
       CAST(amount / 100 AS DECIMAL(12,2)) AS order_amount_usd,
       CASE WHEN lower(status) IN ('y', '1', 'true') THEN true WHEN lower(status) IN ('n', '0', 'false') THEN false END AS is_active,
       coalesce(custid, 'UNKNOWN') AS cleaned_customer_id, source_system, updated_at,
       TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
FROM latest WHERE amount > 0
