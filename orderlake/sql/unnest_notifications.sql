-- include: _notified_items
SELECT message_id, position, event_name, bucket_name, object_key, size_bytes, etag FROM fields
