-- Rows read and orders inserted, updated and left unchanged by each day's ready extracts.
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
  SELECT r.file_date, c.source_path, line_no, CAST(f[1] AS BIGINT) AS id,
         coalesce(strptime(f[6], '%Y-%m-%d %H:%M:%S'), TIMESTAMP '0001-01-01') AS updated_at
  FROM checked c JOIN ready r USING (source_path) WHERE err IS NULL
), newest AS (
  SELECT file_date, id, max(updated_at) AS updated_at FROM good GROUP BY 1, 2
), merged AS (
  SELECT n.file_date, max(e.updated_at) AS stored, n.updated_at
  FROM newest n LEFT JOIN newest e ON e.id = n.id AND e.file_date < n.file_date GROUP BY n.file_date, n.id, n.updated_at
)
SELECT r.file_date, count(*) AS files,
       (SELECT count(*) FROM checked c JOIN ready x USING (source_path) WHERE x.file_date = r.file_date) AS data_rows,
       (SELECT count(*) FROM good g WHERE g.file_date = r.file_date) AS loaded_rows,
       (SELECT count(*) FROM checked c JOIN ready x USING (source_path) WHERE x.file_date = r.file_date AND err IS NOT NULL) AS rejected_rows,
       (SELECT count(*) FROM merged m WHERE m.file_date = r.file_date AND stored IS NULL) AS inserted_orders,
       (SELECT count(*) FROM merged m WHERE m.file_date = r.file_date AND updated_at > stored) AS updated_orders,
       (SELECT count(*) FROM merged m WHERE m.file_date = r.file_date AND updated_at <= stored) AS unchanged_orders
FROM ready r GROUP BY r.file_date
