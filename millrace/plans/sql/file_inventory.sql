-- File counts, bytes and base names per folder and format.
SELECT folder, lower(regexp_extract(file_name, '^[^.]*\.(.*)$', 1)) AS format, count(*) AS file_count,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       array_to_string(list_sort(list(regexp_extract(file_name, '^([^.]*)', 1))), ', ') AS names
FROM landed_files GROUP BY 1, 2
