-- Header and data records with field counts.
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
  FROM file_lines WHERE path IN (SELECT source_path FROM ext) AND length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
)
SELECT source_path, line_no, CASE WHEN line_no = 1 THEN 'header' ELSE 'data' END AS route, CAST(len(raw_fields) AS BIGINT) AS field_count
FROM lines
