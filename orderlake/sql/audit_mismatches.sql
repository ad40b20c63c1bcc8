WITH o AS (SELECT object_key, etag, CAST(size_bytes // 1000 AS VARCHAR) || '.' || coalesce(nullif(rtrim(lpad(CAST(size_bytes % 1000 AS VARCHAR), 3, '0'), '0'), ''), '0') AS object_size FROM landing_objects)
SELECT a.file_name, a.file_etag AS recorded_etag, o.etag AS object_etag, a.file_size AS recorded_size, o.object_size
FROM o JOIN file_audit a ON a.file_name = o.object_key
WHERE a.file_etag IS DISTINCT FROM o.etag OR a.file_size IS DISTINCT FROM o.object_size
