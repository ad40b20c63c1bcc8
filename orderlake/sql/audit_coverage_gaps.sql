SELECT object_key AS file_name, 'not_audited' AS gap, size_bytes
FROM landing_objects WHERE object_key NOT IN (SELECT file_name FROM file_audit WHERE file_name IS NOT NULL)
UNION ALL
SELECT file_name, 'no_object' AS gap, CAST(NULL AS BIGINT) AS size_bytes
FROM file_audit WHERE pipeline_layer = 'landing_area' AND file_name NOT IN (SELECT object_key FROM landing_objects)
