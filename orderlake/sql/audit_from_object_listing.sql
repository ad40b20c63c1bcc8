SELECT object_key AS file_name, etag AS file_etag,
       CAST(size_bytes // 1000 AS VARCHAR) || '.' ||
       coalesce(nullif(rtrim(lpad(CAST(size_bytes % 1000 AS VARCHAR), 3, '0'), '0'), ''), '0') AS file_size,
       'landing_area' AS pipeline_layer
FROM landing_objects
