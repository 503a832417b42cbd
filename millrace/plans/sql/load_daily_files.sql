-- Extracts split into today's, older and future files.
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
)
SELECT source_path, file_date,
       CASE WHEN file_date = DATE '2024-12-31' THEN 'today' WHEN file_date < DATE '2024-12-31' THEN 'older' WHEN file_date > DATE '2024-12-31' THEN 'future' END AS bucket
FROM ext
