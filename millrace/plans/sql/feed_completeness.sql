-- Expected daily files and markers that are absent.
WITH src AS (SELECT DISTINCT regexp_extract(path, '^landing/(.+)/[^/]+$', 1) AS source FROM landed_files WHERE folder = 'landing'),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-11-02', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS file_date),
present AS (
  SELECT regexp_extract(path, '^landing/(.+)/[^/]+$', 1) AS source, CAST(try_strptime(regexp_extract(file_name, '^orders_(\d{4})_(\d{2})_(\d{2})', 1) || '-' || regexp_extract(file_name, '^orders_(\d{4})_(\d{2})_(\d{2})', 2) || '-' || regexp_extract(file_name, '^orders_(\d{4})_(\d{2})_(\d{2})', 3), '%Y-%m-%d') AS DATE) AS file_date,
         CASE WHEN regexp_matches(file_name, '^orders_\d{4}_\d{2}_\d{2}\.(csv|csv\.gz)$') THEN 'data'
              WHEN regexp_matches(file_name, '^orders_\d{4}_\d{2}_\d{2}\.OK$') THEN 'marker' END AS kind
  FROM landed_files WHERE folder = 'landing')
SELECT s.source, d.file_date, k.kind AS missing
FROM src s CROSS JOIN days d CROSS JOIN (VALUES ('data'), ('marker')) k(kind)
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.source = s.source AND p.file_date = d.file_date AND p.kind = k.kind)
