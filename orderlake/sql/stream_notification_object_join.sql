-- include: _notified_items
SELECT DISTINCT ON (f.message_id, f.object_key) f.message_id, f.object_key,
       coalesce(f.size_bytes = o.size_bytes, false) AS size_match, coalesce(f.etag = o.etag, false) AS etag_match,
       CAST(floor((epoch_us(f.received_at) - epoch_us(o.last_modified)) / 1000.0) AS BIGINT) AS delay_ms
FROM fields f JOIN landing_objects o ON f.object_key = o.object_key
WHERE f.received_at >= o.last_modified AND f.received_at <= o.last_modified + INTERVAL 1 HOUR
