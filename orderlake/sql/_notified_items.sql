-- Shared CTEs: each distinct message's Records items with their 1-based position.
WITH m AS (
  SELECT DISTINCT ON (message_id) message_id, received_at, body FROM bucket_notifications ORDER BY message_id, received_at
), lists AS (
  SELECT message_id, received_at, json_extract(body, '$.Records[*]') AS lst FROM m
  WHERE json_valid(body) AND json_type(body, '$.Records') = 'ARRAY'
), items AS (
  SELECT message_id, received_at, CAST(i AS INTEGER) AS position, lst[i] AS item
  FROM lists, range(1, len(lst) + 1) AS t(i)
), fields AS (
  SELECT message_id, received_at, position,
         json_extract_string(item, '$.eventName') AS event_name,
         json_extract_string(item, '$.s3.bucket.name') AS bucket_name,
         json_extract_string(item, '$.s3.object.key') AS object_key,
         TRY_CAST(json_extract_string(item, '$.s3.object.size') AS BIGINT) AS size_bytes,
         json_extract_string(item, '$.s3.object.eTag') AS etag
  FROM items
)
