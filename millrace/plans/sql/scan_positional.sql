-- Extract lines by field position.
WITH anyx AS (SELECT path AS source_path FROM landed_files WHERE folder = 'landing' AND regexp_matches(file_name, '^orders_.*\.csv(\.gz)?$')),
lines AS (
  SELECT path AS source_path, line_no, line,
         list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                          THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS raw_fields
  FROM file_lines WHERE path IN (SELECT source_path FROM anyx) AND length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0
)
SELECT source_path, line_no, raw_fields[1] AS c1, raw_fields[2] AS c2, raw_fields[3] AS c3, raw_fields[4] AS c4,
       raw_fields[5] AS c5, raw_fields[6] AS c6, raw_fields[7] AS c7, raw_fields[8] AS c8
FROM lines
