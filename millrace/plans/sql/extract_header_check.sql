-- Required header names missing per extract.
WITH anyx AS (SELECT path AS source_path FROM landed_files WHERE folder = 'landing' AND regexp_matches(file_name, '^orders_.*\.csv(\.gz)?$')),
req(name) AS (VALUES ('id'), ('custid'), ('orderdate'), ('amount'), ('status'), ('updated_at'), ('comments'), ('source_system')),
h AS (SELECT path, string_split(line, ',') AS names FROM file_lines WHERE line_no = 1)
SELECT a.source_path, r.name AS missing_column
FROM anyx a CROSS JOIN req r LEFT JOIN h ON h.path = a.source_path
WHERE NOT coalesce(list_contains(h.names, r.name), false)
