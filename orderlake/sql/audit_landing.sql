-- include: _notified_items
, latest AS (
  SELECT object_key AS file_name, etag AS file_etag, CAST(size_bytes // 1000 AS VARCHAR) || '.' || coalesce(nullif(rtrim(lpad(CAST(size_bytes % 1000 AS VARCHAR), 3, '0'), '0'), ''), '0') AS file_size, 'landing_area' AS pipeline_layer
  FROM fields WHERE object_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY received_at DESC, position DESC) = 1
)
SELECT file_name, file_etag, file_size, pipeline_layer FROM file_audit
WHERE file_name NOT IN (SELECT file_name FROM latest)
UNION ALL
SELECT file_name, file_etag, file_size, pipeline_layer FROM latest
