-- Keep, archive or purge label per landing data file and archive file.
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
SELECT source_path AS path, 'landing' AS folder,
       CASE WHEN EXISTS (SELECT 1 FROM landed_files a WHERE a.folder = 'archive' AND a.path = 'archive/' || e.source || '/' || e.file_name) THEN 'purge'
            WHEN file_date < DATE '2024-12-31' THEN 'archive' ELSE 'keep' END AS action
FROM ext e
UNION ALL
SELECT path, folder, CASE WHEN modified_at < TIMESTAMP '2024-12-24 23:00:00' THEN 'purge' ELSE 'keep' END
FROM landed_files WHERE folder = 'archive' AND NOT ends_with(file_name, '.OK')
