-- Landing files repeating an earlier file's content.
WITH f AS (SELECT * FROM landed_files WHERE folder = 'landing' AND size_bytes > 0),
o AS (SELECT content_md5, size_bytes, path AS original_path,
             row_number() OVER (PARTITION BY content_md5, size_bytes ORDER BY modified_at, path) AS rn FROM f)
SELECT f.path, o.original_path FROM f JOIN o ON f.content_md5 = o.content_md5 AND f.size_bytes = o.size_bytes AND o.rn = 1
WHERE f.path <> o.original_path
