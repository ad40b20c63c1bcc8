WITH keys AS (
  SELECT message_id, json_extract_string(item, '$.s3.object.key') AS k
  FROM (SELECT message_id, unnest(json_extract(body, '$.Records[*]')) AS item FROM bucket_notifications
        WHERE json_valid(body) AND json_type(body, '$.Records') = 'ARRAY')
), n AS (SELECT k, count(DISTINCT message_id) AS notices FROM keys WHERE k IS NOT NULL GROUP BY k)
SELECT object_key, 'not_notified' AS gap, CAST(0 AS BIGINT) AS notices
FROM landing_objects WHERE object_key NOT IN (SELECT k FROM n)
UNION ALL
SELECT k AS object_key, 'no_object' AS gap, notices FROM n WHERE k NOT IN (SELECT object_key FROM landing_objects)
